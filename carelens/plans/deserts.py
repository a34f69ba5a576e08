"""Care deserts in time and in plans: their history, where to open support sites, and the size of a home-care programme.

A desert is a zone in high need without a support site within 1 km, as the zone table has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.cover import greedy_cover
from carelens.operators.scalars import with_global
from carelens.operators.spatial import pairs_within
from carelens.plans.census import sql_count, typed_census
from carelens.plans.directory import edition_sites
from carelens.plans.time_use import distinct_persons, need_per_household, persons
from carelens.plans.zones import DEFAULT_EDITION, ZONE_FRAME_SQL, zone_burden_frame
from carelens.sources.tables import read_table


def _with_total(zones: DataFrame) -> DataFrame:
    """Every zone twice: for its district and for the city's 'total'."""
    return zones.withColumn("cve_mun", F.explode(F.array("cve_mun", F.lit("total"))))


def desert_history(spark: SparkSession, source: str, km: float = 1.0) -> DataFrame:
    """Per directory edition and district (and 'total'): high-need zones, deserts, women in them, new and ended deserts.

    Need stays as the zone table of the latest edition has it; only the support sites change from edition to edition.
    """
    # Published half-years: a handful at any size of the directory.
    editions = sorted(r[0] for r in read_table(spark, source, "establishments").select("edicion").distinct().collect())
    zones = zone_burden_frame(spark, source, km=km).select("cvegeo_ageb", "cve_mun", "women_15_59", "lat", "lon", "high_need").checkpoint()
    support = edition_sites(spark, source, None).where("es_respaldo").select("edicion", "lat", "lon")
    # One spatial join for all editions; what is kept per zone is the few editions in which it is served.
    served = pairs_within(zones.where("high_need").select("cvegeo_ageb", "lat", "lon"), support, km).groupBy("cvegeo_ageb").agg(
        F.collect_set("edicion").alias("served"))
    published = F.array(*[F.lit(e) for e in editions]).cast("array<string>")

    def desert(edition: Column) -> Column:
        return F.col("high_need") & ~F.coalesce(F.array_contains("served", edition), F.lit(False))

    states = F.transform(published, lambda e, i: F.struct(
        e.alias("edicion"), desert(e).alias("desert"), desert(F.get(published, i - 1)).alias("before")))
    rows = _with_total(zones.join(served, "cvegeo_ageb", "left").select("cve_mun", "women_15_59", "high_need", F.inline(states)))
    later = F.col("edicion") > editions[0] if editions else F.lit(False)
    return rows.groupBy("edicion", "cve_mun").agg(
        F.count_if("high_need").alias("high_need_zones"), F.count_if("desert").alias("desert_zones"),
        F.sum(F.when(F.col("desert"), F.col("women_15_59")).otherwise(0)).cast("bigint").alias("women_in_deserts"),
        F.count_if(F.col("desert") & ~F.col("before")).alias("new_deserts"), F.count_if(F.col("before") & ~F.col("desert")).alias("ended_deserts")).select(
        "edicion", "cve_mun", "high_need_zones", "desert_zones", "women_in_deserts",
        F.when(later, F.col("new_deserts")).alias("new_deserts"), F.when(later, F.col("ended_deserts")).alias("ended_deserts"))


def place_support_sites(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION, km: float = 1.0) -> DataFrame:
    """Where to open support sites so that every care desert has one within ``km``, the most useful first.

    A site may stand at the point of any zone. Each is chosen for the women in deserts that no earlier one serves.
    """
    zones = zone_burden_frame(spark, source, edition, km).select("cvegeo_ageb", "cve_mun", "women_15_59", "lat", "lon", "desert").checkpoint()
    deserts = zones.where("desert").select(F.col("cvegeo_ageb").alias("target"), F.col("women_15_59").cast("long").alias("weight"), "lat", "lon")
    chosen = greedy_cover(pairs_within(deserts, zones.select(F.col("cvegeo_ageb").alias("site"), "lat", "lon"), km))
    women = with_global(chosen, deserts.agg(F.sum("weight").alias("all_women")))
    return women.join(zones.select(F.col("cvegeo_ageb").alias("site"), "cve_mun"), "site").select(
        "position", F.col("site").alias("cvegeo_ageb"), "cve_mun", F.col("targets").alias("deserts_served"),
        F.col("weight").alias("women_served"), (F.col("running") * 100.0 / F.col("all_women")).alias("cum_pct"))


def size_home_care_programme(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Per district (and 'total'), what a home-care programme for its care deserts has to reach.

    Zones, women 15-59, households and people needing care in deserts; the people are turned into households by
    the survey's mean number of people needing care in a household that has any.
    """
    homes = typed_census(read_table(spark, source, "census_zones"), "ageb").select(F.col("clave").alias("cvegeo_ageb"), "tothog")
    zones = _with_total(zone_burden_frame(spark, source, edition).join(homes, "cvegeo_ageb", "left"))
    total = lambda value: F.sum(F.when(F.col("desert"), F.coalesce(value, F.lit(0))).otherwise(0)).cast("bigint").alias
    sums = zones.groupBy("cve_mun").agg(F.count_if("desert").alias("desert_zones"), total("women_15_59")("women"),
                                        total("tothog")("households"), total("need")("people_in_need"))
    per_home = need_per_household(distinct_persons(persons(spark, source))).agg(
        F.try_divide(F.sum(F.col("w") * F.col("k")), F.sum("w")).alias("people_per_household"))
    return with_global(sums, per_home).withColumn(
        "households_in_need", F.round(F.try_divide("people_in_need", "people_per_household")).cast("bigint"))


_DISTANCE_SQL = """2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - z.lat) / 2), 2)
  + cos(radians(z.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - z.lon) / 2), 2))))"""

# Reference SQL for DuckDB: deserts of every edition, each by a brute-force distance join.
DESERT_HISTORY_SQL = f"""
WITH z AS (SELECT cvegeo_ageb, cve_mun, women_15_59, lat, lon, high_need FROM ({ZONE_FRAME_SQL})),
s AS (SELECT edicion, latitud AS lat, longitud AS lon FROM (
        SELECT *, row_number() OVER (PARTITION BY id, edicion ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST, latitud DESC NULLS LAST,
               longitud DESC NULLS LAST) AS rn FROM establishments)
      WHERE rn = 1 AND trim(codigo_act) IN ('624411', '624412', '623311', '623312', '624121', '624122')
        AND latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0)),
e AS (SELECT DISTINCT edicion FROM establishments),
near AS (SELECT DISTINCT s.edicion, z.cvegeo_ageb FROM z JOIN s ON z.high_need AND {_DISTANCE_SQL} <= 1.0),
d AS (SELECT e.edicion, z.*, z.high_need AND near.cvegeo_ageb IS NULL AS desert
      FROM e CROSS JOIN z LEFT JOIN near ON near.edicion = e.edicion AND near.cvegeo_ageb = z.cvegeo_ageb),
p AS (SELECT *, lag(desert) OVER (PARTITION BY cvegeo_ageb ORDER BY edicion) AS old FROM d),
t AS (SELECT * FROM p UNION ALL SELECT * REPLACE ('total' AS cve_mun) FROM p)
SELECT edicion, cve_mun, count(*) FILTER (WHERE high_need), count(*) FILTER (WHERE desert), coalesce(sum(women_15_59) FILTER (WHERE desert), 0),
  CASE WHEN edicion > (SELECT min(edicion) FROM e) THEN count(*) FILTER (WHERE desert AND NOT old) END AS new_deserts,
  CASE WHEN edicion > (SELECT min(edicion) FROM e) THEN count(*) FILTER (WHERE old AND NOT desert) END AS ended_deserts
FROM t GROUP BY edicion, cve_mun
"""

# Reference SQL for DuckDB: need in care deserts per district, in people and households.
HOME_CARE_PROGRAMME_SQL = f"""
WITH h AS (SELECT DISTINCT trim(ENTIDAD) || lpad(trim(MUN), 3, '0') || trim(LOC) || trim(AGEB) AS cvegeo_ageb, {sql_count("TOTHOG")} AS homes
           FROM census_zones WHERE trim(NOM_LOC) = 'Total AGEB urbana'),
z AS (SELECT cve_mun, women_15_59, need, homes, desert FROM ({ZONE_FRAME_SQL}) LEFT JOIN h USING (cvegeo_ageb)),
t AS (SELECT * FROM z UNION ALL SELECT * REPLACE ('total' AS cve_mun) FROM z),
n AS (SELECT llavehog, count(*) AS k, max(fac_hog) AS w FROM (SELECT DISTINCT ON (llavehog, n_ren) * FROM survey_persons)
      WHERE edad <= 5 OR p3_6_6 = '1' GROUP BY llavehog),
m AS (SELECT sum(w * k) / sum(w) AS mean FROM n),
g AS (SELECT cve_mun, count(*) FILTER (WHERE desert) AS desert_zones, coalesce(sum(women_15_59) FILTER (WHERE desert), 0) AS women,
        coalesce(sum(homes) FILTER (WHERE desert), 0) AS households, coalesce(sum(need) FILTER (WHERE desert), 0) AS people_in_need
      FROM t GROUP BY cve_mun)
SELECT g.*, mean AS people_per_household, CAST(floor(people_in_need / mean + 0.5) AS BIGINT) AS households_in_need FROM g, m
"""
