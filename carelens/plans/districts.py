"""District jobs: summaries, supply pressure, ranks, context against the city and nested profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.codes import ELDER_CODES, NURSERY_CODES, PUBLIC_NURSERY_CODES
from carelens.functions.expr import code_type, to_decimal
from carelens.operators.ranking import median_context, rank_indicators, top_k_concentration
from carelens.plans.census import district_names, typed_census
from carelens.plans.directory import edition_sites, latest_per_id, read_directory
from carelens.plans.zones import DEFAULT_EDITION, ZONE_FRAME_SQL, desert_counts, zone_burden_frame
from carelens.session import state_path
from carelens.sources.tables import read_table, write_and_read


def _site_counts(spark: SparkSession, source: str, edition: str) -> DataFrame:
    """Per district: nurseries, public nurseries and elder-care sites of the edition (one row per id)."""
    d = latest_per_id(read_directory(spark, source, edition, ("id", "edicion", "nom_estab", "codigo_act", "cve_mun",
                                                              "capturado_en")))
    code = F.trim("codigo_act")
    from carelens.functions.expr import pad_district

    return d.groupBy(pad_district("cve_mun").alias("cve_mun")).agg(
        F.count_if(code.isin(list(NURSERY_CODES))).alias("nurseries"),
        F.count_if(code.isin(list(PUBLIC_NURSERY_CODES))).alias("public_nurseries"),
        F.count_if(code.isin(list(ELDER_CODES))).alias("elder_sites"))


def district_summary_frame(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION,
                           zones: DataFrame | None = None) -> DataFrame:
    """Unrounded district summary built on the zone table (kept zones only)."""
    z = zones if zones is not None else zone_burden_frame(spark, source, edition)
    counts = desert_counts(z).filter(F.col("cve_mun") != "total")
    sums = z.groupBy("cve_mun").agg(F.sum("need").alias("_need"), F.sum("women_15_59").alias("_women"),
                                    F.sum("children").alias("_children"))
    sites = _site_counts(spark, source, edition)
    names = district_names(read_table(spark, source, "census_zones"))
    j = counts.join(sums, "cve_mun").join(sites, "cve_mun", "left").join(names, "cve_mun", "left")
    nurseries = F.coalesce(F.col("nurseries"), F.lit(0))
    return j.select(
        "cve_mun", "district_name", "zones", "high_need_zones", "desert_zones", "women_in_deserts",
        F.try_divide(F.col("desert_zones") * 100.0, F.when(F.col("high_need_zones") > 0, F.col("high_need_zones"))).alias("pct_deserts"),
        F.try_divide(F.col("_need") * 100.0, F.col("_women")).alias("burden"),
        nurseries.alias("nurseries"),
        F.try_divide(F.col("public_nurseries") * 100.0, F.when(nurseries > 0, nurseries)).alias("public_nursery_pct"),
        F.try_divide(F.col("_children").cast("double"), F.when(nurseries > 0, nurseries)).alias("children_per_nursery"))


def build_district_summary(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION,
                           target: str | None = None) -> DataFrame:
    """Per district: population burden, zones, high-need zones, deserts, women in them, facility pressure."""
    out = rounded_summary(district_summary_frame(spark, source, edition))
    return write_and_read(spark, out, target or state_path(spark, "district_summary", source))


def rounded_summary(d: DataFrame) -> DataFrame:
    """The published district summary: counts as integers, ratios rounded half up."""
    return d.select("cve_mun", "district_name", F.col("zones").cast("int"), F.col("high_need_zones").cast("int"),
                   F.col("desert_zones").cast("int"), F.col("women_in_deserts").cast("bigint"),
                   to_decimal("pct_deserts", 5, 1).alias("pct_deserts"), to_decimal("burden", 6, 1).alias("burden"),
                   F.col("nurseries").cast("int"), to_decimal("public_nursery_pct", 5, 1).alias("public_nursery_pct"),
                   to_decimal("children_per_nursery", 10, 1).alias("children_per_nursery"))


def district_supply_pressure(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Per census district: nurseries and elder-care sites against children 0-5 and people 60+."""
    census = read_table(spark, source, "census_zones")
    districts = typed_census(census, "municipio").select("cve_mun").distinct()
    pop = typed_census(census, "ageb").groupBy("cve_mun").agg(
        (F.coalesce(F.sum("p_0a2"), F.lit(0)) + F.coalesce(F.sum("p_3a5"), F.lit(0))).alias("children"),
        F.sum("p_60ymas_f").alias("older"))
    sites = _site_counts(spark, source, edition)
    j = districts.join(pop, "cve_mun", "left").join(sites, "cve_mun", "left")
    n = F.coalesce("nurseries", F.lit(0))
    e = F.coalesce("elder_sites", F.lit(0))
    return j.select(
        "cve_mun", n.cast("bigint").alias("nurseries"), e.cast("bigint").alias("elder_sites"),
        to_decimal(F.try_divide(F.col("children").cast("double"), F.when(n > 0, n)), 12, 1).alias("children_per_nursery"),
        to_decimal(F.try_divide(F.col("older").cast("double"), F.when(e > 0, e)), 12, 1).alias("older_per_site"),
        to_decimal(F.try_divide(F.coalesce("public_nurseries", F.lit(0)) * 100.0, F.when(n > 0, n)), 5, 1).alias("public_pct"))


RANKED = ["burden", "pct_deserts", "children_per_nursery", "women_in_deserts"]


def rank_districts(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Competition ranks of districts on burden, desert share, children per nursery and women in deserts."""
    return rank_indicators(rounded_summary(district_summary_frame(spark, source, edition)), "cve_mun", RANKED)


def vs_city_frame(d: DataFrame) -> DataFrame:
    return median_context(d, "cve_mun", ["burden", "pct_deserts", "children_per_nursery"],
                          ["women_in_deserts", "desert_zones", "nurseries"])


def district_vs_city(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Each district's indicators against the city median, and its share of city totals for counts."""
    return vs_city_frame(rounded_summary(district_summary_frame(spark, source, edition)))


def high_burden_low_supply_districts(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Districts strictly above the median burden and the median children per nursery."""
    return high_burden_frame(rounded_summary(district_summary_frame(spark, source, edition)))


def high_burden_frame(summary: DataFrame) -> DataFrame:
    d = summary.select("cve_mun", F.col("burden").cast("double"), F.col("children_per_nursery").cast("double"))
    from carelens.operators.scalars import with_global

    med = d.agg(F.median("burden").alias("_mb"), F.median("children_per_nursery").alias("_mc"))
    j = with_global(d, med)
    return j.filter((F.col("burden") > F.col("_mb")) & (F.col("children_per_nursery") > F.col("_mc"))) \
        .select("cve_mun", "burden", "children_per_nursery")


def top_districts_by_deserts(spark: SparkSession, source: str, k: int = 3, edition: str = DEFAULT_EDITION) -> DataFrame:
    """The ``k`` districts with most women in deserts, cumulative share, affected/served/not-applicable."""
    return top_frame(district_summary_frame(spark, source, edition), k)


def top_frame(summary: DataFrame, k: int = 3) -> DataFrame:
    d = summary.withColumn("_appl", F.col("high_need_zones") > 0)
    out = top_k_concentration(d, "cve_mun", "women_in_deserts", k, applicable="_appl")
    return out.select("position", "cve_mun", F.col("women_in_deserts").cast("bigint"), "cum_share", "affected",
                      "served", "not_applicable")


def census_coverage(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Share of each published state and district population that its zone rows account for, and the
    share of those zones and people with a located centroid in the edition."""
    from carelens.plans.directory import centroids, located_sites

    census = read_table(spark, source, "census_zones")
    parents = typed_census(census, "entidad").unionByName(typed_census(census, "municipio")).select(
        F.col("nivel").alias("level"), "clave", F.col("pobtot").alias("parent_total"))
    located = centroids(located_sites(spark, source, edition)).select(F.col("zone").alias("clave"),
                                                                      F.lit(True).alias("_loc"))
    zones = typed_census(census, "ageb").select("clave", "pobtot").join(located, "clave", "left") \
        .withColumn("_loc", F.coalesce("_loc", F.lit(False)))
    per = zones.select(F.explode(F.array(
        F.struct(F.lit("entidad").alias("level"), F.substring("clave", 1, 2).alias("pkey")),
        F.struct(F.lit("municipio").alias("level"), F.substring("clave", 1, 5).alias("pkey")))).alias("p"),
        "pobtot", "_loc").select("p.level", F.col("p.pkey").alias("clave"), "pobtot", "_loc")
    agg = per.groupBy("level", "clave").agg(
        F.sum("pobtot").alias("child_sum"), F.count(F.lit(1)).alias("zones"),
        F.count_if("_loc").alias("_nloc"), F.sum(F.when(F.col("_loc"), F.col("pobtot"))).alias("_ploc"))
    j = parents.join(agg, ["level", "clave"], "left")
    child = F.coalesce("child_sum", F.lit(0))
    zones_n = F.coalesce("zones", F.lit(0))
    return j.select(
        "level", "clave", child.cast("bigint").alias("child_sum"), F.col("parent_total").cast("bigint"),
        to_decimal(F.try_divide(child * 100.0, F.when(F.col("parent_total") != 0, F.col("parent_total"))), 7, 1).alias("pct"),
        zones_n.cast("bigint").alias("zones"),
        to_decimal(F.try_divide(F.coalesce("_nloc", F.lit(0)) * 100.0, F.when(zones_n > 0, zones_n)), 5, 1).alias("located_pct"),
        to_decimal(F.try_divide(F.coalesce("_ploc", F.lit(0)) * 100.0, F.when(child != 0, child)), 5, 1).alias("located_people_pct"))


def district_profiles(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """One nested row per district: ranks, city context, need funnel, facility mix and finding flags.

    Every part is computed for all districts at once and joined on the district code; the arrays hold a
    handful of entries per district (indicators, stages, facility types).
    """
    from carelens.plans.zones import funnel_frame

    # The zone table and the summary feed every part: checkpoint them to the shared folder (this cuts the
    # lineage, so a lost executor does not recompute the radius join) and build the parts from the files.
    from carelens.session import shared_root

    shared_root(spark)
    z = zone_burden_frame(spark, source, edition).checkpoint()
    summary = district_summary_frame(spark, source, edition, zones=z).checkpoint()
    ranks = rank_indicators(rounded_summary(summary), "cve_mun", RANKED).groupBy("cve_mun").agg(F.array_sort(F.collect_list(
        F.struct("indicator", "value", "rank", "n", "extreme", "tied"))).alias("ranks"))
    context = vs_city_frame(rounded_summary(summary)).groupBy("cve_mun").agg(F.array_sort(F.collect_list(
        F.struct("indicator", "value", "city_median", "diff", "share_pct"))).alias("context"))
    funnel = funnel_frame(z).filter(F.col("cve_mun") != "total").groupBy("cve_mun").agg(
        F.array_sort(F.collect_list(F.struct("stage_no", "stage", "zones", "women"))).alias("funnel"))
    care = edition_sites(spark, source, edition).filter(F.col("es_cuidado")) \
        .groupBy("cve_mun", code_type("codigo_act").alias("type")).agg(
            F.count_if(F.col("sector") == "Privado").alias("privado"),
            F.count_if(F.col("sector") == "Público").alias("publico"))
    mix = care.groupBy("cve_mun").agg(F.array_sort(F.collect_list(F.struct("type", "privado", "publico"))).alias("facility_mix"))
    flagged = high_burden_frame(rounded_summary(summary)).select("cve_mun", F.lit(True).alias("_hb"))
    top = top_frame(summary, 3).select("cve_mun", F.lit(True).alias("_top"))
    j = (summary.join(ranks, "cve_mun", "left").join(context, "cve_mun", "left").join(funnel, "cve_mun", "left")
         .join(mix, "cve_mun", "left").join(flagged, "cve_mun", "left").join(top, "cve_mun", "left"))
    findings = F.struct(
        F.coalesce("_top", F.lit(False)).alias("top_desert_district"),
        F.coalesce("_hb", F.lit(False)).alias("high_burden_low_supply"),
        (F.col("desert_zones") > 0).alias("has_deserts"),
        (F.col("nurseries") == 0).alias("no_nurseries"))
    return j.select("cve_mun", "district_name",
                    F.struct("zones", "high_need_zones", "desert_zones", "women_in_deserts", "pct_deserts", "burden",
                             "nurseries", "public_nursery_pct", "children_per_nursery").alias("summary"),
                    "ranks", "context", "funnel", "facility_mix", findings.alias("findings"))


# Reference SQL for DuckDB: nurseries and elder-care sites against children and older people per district.
DISTRICT_SUPPLY_PRESSURE_SQL = """
WITH t AS (
  SELECT DISTINCT ON (ENTIDAD, MUN, LOC, AGEB) trim(NOM_LOC) AS lv, lpad(trim(MUN), 3, '0') AS cve_mun,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_0A2), ''), '*'), 'N/D') AS DOUBLE)) AS INTEGER) AS c02,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_3A5), ''), '*'), 'N/D') AS DOUBLE)) AS INTEGER) AS c35,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_60YMAS_F), ''), '*'), 'N/D') AS DOUBLE)) AS INTEGER) AS f60
  FROM census_zones),
d AS (SELECT DISTINCT cve_mun FROM t WHERE lv = 'Total del municipio'),
pop AS (SELECT cve_mun, coalesce(sum(c02), 0) + coalesce(sum(c35), 0) AS children, sum(f60) AS older
        FROM t WHERE lv = 'Total AGEB urbana' GROUP BY 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST,
        codigo_act DESC NULLS LAST, cve_mun DESC NULLS LAST) AS rn FROM establishments WHERE edicion = '2026_05') WHERE rn = 1),
s AS (SELECT lpad(trim(cve_mun), 3, '0') AS cve_mun,
        count(*) FILTER (WHERE trim(codigo_act) IN ('624411', '624412')) AS nurseries,
        count(*) FILTER (WHERE trim(codigo_act) = '624412') AS pub,
        count(*) FILTER (WHERE trim(codigo_act) IN ('623311', '623312', '624121', '624122')) AS elder FROM e GROUP BY 1)
SELECT d.cve_mun, coalesce(s.nurseries, 0) AS nurseries, coalesce(s.elder, 0) AS elder_sites,
  round(pop.children / NULLIF(coalesce(s.nurseries, 0), 0), 1) AS children_per_nursery,
  round(pop.older / NULLIF(coalesce(s.elder, 0), 0), 1) AS older_per_site,
  round(100.0 * coalesce(s.pub, 0) / NULLIF(coalesce(s.nurseries, 0), 0), 1) AS public_pct
FROM d LEFT JOIN pop USING (cve_mun) LEFT JOIN s USING (cve_mun)
"""


# Reference SQL for DuckDB: the district summary over the zone table, the edition's nurseries and names.
DISTRICT_SUMMARY_SQL = """
WITH z AS (__ZONES__),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST,
        codigo_act DESC NULLS LAST, cve_mun DESC NULLS LAST) AS rn FROM establishments WHERE edicion = '2026_05') WHERE rn = 1),
s AS (SELECT lpad(trim(cve_mun), 3, '0') AS cve_mun, count(*) FILTER (WHERE trim(codigo_act) IN ('624411', '624412')) AS nurseries,
             count(*) FILTER (WHERE trim(codigo_act) = '624412') AS pub FROM e GROUP BY 1),
names AS (SELECT lpad(trim(MUN), 3, '0') AS cve_mun, min(NOM_MUN) AS district_name FROM census_zones
          WHERE trim(NOM_LOC) = 'Total del municipio' GROUP BY 1),
g AS (SELECT cve_mun, count(*) AS zones, count(*) FILTER (WHERE high_need) AS hn, count(*) FILTER (WHERE desert) AS dz,
             coalesce(sum(women_15_59) FILTER (WHERE desert), 0) AS wd, sum(need) AS need, sum(women_15_59) AS women,
             sum(children) AS children FROM z GROUP BY 1)
SELECT g.cve_mun, names.district_name, CAST(g.zones AS INTEGER) AS zones, CAST(hn AS INTEGER) AS high_need_zones,
  CAST(dz AS INTEGER) AS desert_zones, wd AS women_in_deserts, round(100.0 * dz / NULLIF(hn, 0), 1) AS pct_deserts,
  round(100.0 * need / women, 1) AS burden, CAST(coalesce(s.nurseries, 0) AS INTEGER) AS nurseries,
  round(100.0 * s.pub / NULLIF(coalesce(s.nurseries, 0), 0), 1) AS public_nursery_pct,
  round(children / NULLIF(coalesce(s.nurseries, 0), 0), 1) AS children_per_nursery
FROM g LEFT JOIN s USING (cve_mun) LEFT JOIN names USING (cve_mun)
"""

# Reference SQL for DuckDB: competition ranks of districts on four indicators, with tied peers.
RANK_DISTRICTS_SQL = """
WITH d AS (__SUMMARY__),
l AS (SELECT cve_mun, i.indicator, CASE i.indicator WHEN 'burden' THEN CAST(burden AS DOUBLE)
        WHEN 'pct_deserts' THEN CAST(pct_deserts AS DOUBLE) WHEN 'children_per_nursery' THEN CAST(children_per_nursery AS DOUBLE)
        ELSE CAST(women_in_deserts AS DOUBLE) END AS value
      FROM d, (VALUES ('burden'), ('pct_deserts'), ('children_per_nursery'), ('women_in_deserts')) AS i(indicator)),
r AS (SELECT *, CAST(count(value) OVER (PARTITION BY indicator) AS INTEGER) AS n,
             CASE WHEN value IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM l l2 WHERE l2.indicator = l.indicator AND l2.value > l.value) AS INTEGER) END AS rank
      FROM l)
SELECT cve_mun, indicator, value, rank, n,
  CASE WHEN value IS NULL THEN [] ELSE coalesce((SELECT list_sort(list(l3.cve_mun)) FROM l l3
       WHERE l3.indicator = r.indicator AND l3.value = r.value AND l3.cve_mun <> r.cve_mun), []) END AS tied,
  coalesce(value IS NOT NULL AND (rank <= 2 OR rank > n - 2), false) AS extreme
FROM r
"""

# Reference SQL for DuckDB: how much of each published state and district total the zone rows hold.
CENSUS_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT ON (ENTIDAD, MUN, LOC, AGEB) trim(NOM_LOC) AS lv, trim(ENTIDAD) AS e, lpad(trim(MUN), 3, '0') AS m,
             trim(LOC) AS l, trim(AGEB) AS a,
             TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(POBTOT), ''), '*'), 'N/D') AS DOUBLE)) AS INTEGER) AS pob
           FROM census_zones),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST,
        codigo_act DESC NULLS LAST, per_ocu DESC NULLS LAST, cve_ent DESC NULLS LAST, cve_mun DESC NULLS LAST,
        cve_loc DESC NULLS LAST, ageb DESC NULLS LAST, latitud DESC NULLS LAST, longitud DESC NULLS LAST,
        fecha_alta DESC NULLS LAST) AS rn FROM establishments WHERE edicion = '2026_05') WHERE rn = 1),
loc AS (SELECT DISTINCT trim(cve_ent) || lpad(trim(cve_mun), 3, '0') || trim(cve_loc) || trim(ageb) AS clave FROM e
        WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0) AND ageb IS NOT NULL),
z AS (SELECT e || m || l || a AS clave, e, e || m AS em, pob, (e || m || l || a) IN (SELECT clave FROM loc) AS located
      FROM t WHERE lv = 'Total AGEB urbana'),
p AS (SELECT 'entidad' AS level, e AS clave, pob AS parent_total FROM t WHERE lv = 'Total de la entidad'
      UNION ALL SELECT 'municipio', e || m, pob FROM t WHERE lv = 'Total del municipio'),
c AS (SELECT 'entidad' AS level, e AS clave, sum(pob) AS child_sum, count(*) AS zones, count(*) FILTER (WHERE located) AS nl,
             sum(pob) FILTER (WHERE located) AS pl FROM z GROUP BY 2
      UNION ALL SELECT 'municipio', em, sum(pob), count(*), count(*) FILTER (WHERE located), sum(pob) FILTER (WHERE located) FROM z GROUP BY 2)
SELECT p.level, p.clave, coalesce(c.child_sum, 0) AS child_sum, p.parent_total,
  round(100.0 * coalesce(c.child_sum, 0) / NULLIF(p.parent_total, 0), 1) AS pct, coalesce(c.zones, 0) AS zones,
  round(100.0 * coalesce(c.nl, 0) / NULLIF(coalesce(c.zones, 0), 0), 1) AS located_pct,
  round(100.0 * coalesce(c.pl, 0) / NULLIF(coalesce(c.child_sum, 0), 0), 1) AS located_people_pct
FROM p LEFT JOIN c USING (level, clave)
"""

DISTRICT_SUMMARY_SQL = DISTRICT_SUMMARY_SQL.replace("__ZONES__", ZONE_FRAME_SQL)
RANK_DISTRICTS_SQL = RANK_DISTRICTS_SQL.replace("__SUMMARY__", DISTRICT_SUMMARY_SQL)

# Reference SQL for DuckDB: the three districts with most women in deserts and the district counts.
TOP_DISTRICTS_SQL = f"""
WITH d AS ({DISTRICT_SUMMARY_SQL}),
tot AS (SELECT sum(women_in_deserts) AS total, CAST(count(*) FILTER (WHERE women_in_deserts > 0) AS INTEGER) AS affected,
               CAST(count(*) FILTER (WHERE coalesce(women_in_deserts, 0) = 0 AND high_need_zones > 0) AS INTEGER) AS served,
               CAST(count(*) FILTER (WHERE NOT high_need_zones > 0) AS INTEGER) AS not_applicable FROM d),
k AS (SELECT cve_mun, women_in_deserts, row_number() OVER (ORDER BY women_in_deserts DESC, cve_mun) AS position FROM d
      WHERE women_in_deserts > 0)
SELECT CAST(position AS INTEGER) AS position, cve_mun, women_in_deserts,
  100.0 * sum(women_in_deserts) OVER (ORDER BY position) / tot.total AS cum_share, affected, served, not_applicable
FROM k, tot WHERE position <= 3
"""

# Reference SQL for DuckDB: districts strictly above both medians.
HIGH_BURDEN_LOW_SUPPLY_SQL = f"""
WITH d AS ({DISTRICT_SUMMARY_SQL}),
m AS (SELECT median(CAST(burden AS DOUBLE)) AS mb, median(CAST(children_per_nursery AS DOUBLE)) AS mc FROM d)
SELECT cve_mun, CAST(burden AS DOUBLE) AS burden, CAST(children_per_nursery AS DOUBLE) AS children_per_nursery
FROM d, m WHERE burden > mb AND children_per_nursery > mc
"""

# Reference SQL for DuckDB: each district's indicators against the city median and totals.
DISTRICT_VS_CITY_SQL = f"""
WITH d AS ({DISTRICT_SUMMARY_SQL}),
l AS (SELECT cve_mun, i.indicator, i.is_count, CASE i.indicator WHEN 'burden' THEN CAST(burden AS DOUBLE)
        WHEN 'pct_deserts' THEN CAST(pct_deserts AS DOUBLE) WHEN 'children_per_nursery' THEN CAST(children_per_nursery AS DOUBLE)
        WHEN 'women_in_deserts' THEN CAST(women_in_deserts AS DOUBLE) WHEN 'desert_zones' THEN CAST(desert_zones AS DOUBLE)
        ELSE CAST(nurseries AS DOUBLE) END AS value
      FROM d, (VALUES ('burden', false), ('pct_deserts', false), ('children_per_nursery', false), ('women_in_deserts', true),
                      ('desert_zones', true), ('nurseries', true)) AS i(indicator, is_count)),
s AS (SELECT indicator, median(value) AS city_median, sum(value) AS total FROM l GROUP BY 1)
SELECT l.cve_mun, l.indicator, l.value, s.city_median, l.value - s.city_median AS diff,
  CASE WHEN l.is_count AND s.total <> 0 THEN 100.0 * l.value / s.total END AS share_pct
FROM l JOIN s USING (indicator)
"""
