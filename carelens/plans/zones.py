"""Zone jobs: care burden, support within 1 km, high-need zones and care deserts, and district rollups.

A zone is a census tract (AGEB). Its position is the median position of the directory's establishments
in it; support sites are the six support activity codes. A zone is high-need when its burden is at or
above the 0.75 quantile over located zones, and a desert when it is high-need with no support site
within 1 km.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.codes import CARE_CODES, NURSERY_CODES, SUPPORT_CODES
from carelens.functions.expr import to_decimal
from carelens.operators.quantiles import overall_quantile
from carelens.operators.scalars import with_global
from carelens.operators.spatial import radius_count
from carelens.plans.census import area_ratios
from carelens.plans.directory import centroids, edition_sites, located_sites
from carelens.session import state_path
from carelens.sources.tables import read_table, write_and_read

DEFAULT_EDITION = "2026_05"


def zone_burden_frame(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION, km: float = 1.0,
                      q: float = 0.75) -> DataFrame:
    """Unrounded zone table behind the zone, desert and district jobs.

    Columns: cvegeo_ageb, cve_mun, women_15_59, need, children, burden (double), lat, lon, nurseries_1km,
    support_1km, threshold, high_need, desert.
    """
    zones = area_ratios(read_table(spark, source, "census_zones"), "ageb").select(
        F.col("clave").alias("cvegeo_ageb"), "cve_mun", "women_15_59", "need",
        (F.col("p_0a2") + F.col("p_3a5")).alias("children"), "burden")
    sites = edition_sites(spark, source, edition)
    points = centroids(sites).select(F.col("zone").alias("cvegeo_ageb"), "lat", "lon")
    z = zones.join(points, "cvegeo_ageb", "left")
    code = F.col("codigo_act")
    counts = radius_count(z.filter(F.col("lat").isNotNull()).select("cvegeo_ageb", "lat", "lon"),
                          sites.filter(F.col("lat").isNotNull()), "cvegeo_ageb",
                          {"nurseries_1km": code.isin(list(NURSERY_CODES)),
                           "support_1km": code.isin(list(SUPPORT_CODES))}, km=km)
    z = z.join(counts, "cvegeo_ageb", "left")
    z = with_global(z, overall_quantile(z.filter(F.col("lat").isNotNull()), "burden", q, "threshold"))
    located = F.col("lat").isNotNull()
    high = located & (F.col("burden") >= F.col("threshold"))
    return z.withColumn("high_need", F.coalesce(high, F.lit(False))) \
        .withColumn("desert", F.col("high_need") & (F.coalesce(F.col("support_1km"), F.lit(0)) == 0))


def build_zone_burden(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION,
                      target: str | None = None) -> DataFrame:
    """Per census zone: burden, nurseries and support sites within 1 km, high-need and desert flags."""
    out = zone_table(zone_burden_frame(spark, source, edition))
    return write_and_read(spark, out, target or state_path(spark, "zone_burden", source))


def zone_table(z: DataFrame) -> DataFrame:
    """The published zone table: counts as integers, burden rounded half up to 1 place."""
    return z.select("cvegeo_ageb", "cve_mun", F.col("women_15_59").cast("int").alias("women_15_59"),
                    to_decimal("burden", 6, 1).alias("burden"), "lat", "lon",
                    F.col("nurseries_1km").cast("int").alias("nurseries_1km"),
                    F.col("support_1km").cast("int").alias("support_1km"), "high_need", "desert")


def flag_care_deserts(spark: SparkSession, source: str, q: float = 0.75, edition: str = DEFAULT_EDITION) -> DataFrame:
    """High-need and desert flags per zone, with the quantile threshold used."""
    z = zone_burden_frame(spark, source, edition, q=q)
    return z.select("cvegeo_ageb", "burden", "threshold", "high_need", "desert")


def support_within_radius(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION,
                          km: float = 1.0) -> DataFrame:
    """For each located zone of the edition: nursery, support and care sites within ``km``."""
    sites = located_sites(spark, source, edition)
    points = centroids(sites).select("zone", "lat", "lon")
    code = F.col("codigo_act")
    counts = radius_count(points, sites, "zone", {
        "nursery": code.isin(list(NURSERY_CODES)), "support": code.isin(list(SUPPORT_CODES)),
        "care": code.isin(list(CARE_CODES))}, km=km)
    return counts.select("zone", F.expr("stack(3, 'nursery', nursery, 'support', support, 'care', care)")
                         .alias("class", "sites")).select("zone", "class", F.col("sites").cast("bigint"))


def desert_counts(z: DataFrame, by: str = "cve_mun") -> DataFrame:
    """Zones, high-need zones, deserts and women in deserts per district plus a 'total' row."""
    aggs = [F.count(F.lit(1)).alias("zones"), F.count_if("high_need").alias("high_need_zones"),
            F.count_if("desert").alias("desert_zones"),
            F.coalesce(F.sum(F.when(F.col("desert"), F.col("women_15_59"))), F.lit(0)).cast("bigint").alias("women_in_deserts")]
    per = z.groupBy(by).agg(*aggs)
    tot = z.agg(*aggs).withColumn(by, F.lit("total"))
    return per.unionByName(tot)


def desert_rollup(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Per district (and 'total'): zones, high-need zones, deserts, women in deserts and shares."""
    return rollup_frame(zone_burden_frame(spark, source, edition))


def rollup_frame(z: DataFrame) -> DataFrame:
    """Desert counts and shares per district and 'total' from the zone table."""
    c = desert_counts(z)
    return c.select(
        "cve_mun", "zones", "high_need_zones", "desert_zones", "women_in_deserts",
        to_decimal(F.try_divide(F.col("desert_zones") * 100.0, F.when(F.col("high_need_zones") > 0, F.col("high_need_zones"))), 5, 1)
        .alias("pct_of_high_need"),
        to_decimal(F.try_divide(F.col("desert_zones") * 100.0, F.col("zones")), 5, 1).alias("pct_of_zones"))


def need_funnel(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Per district (and 'total'), zones and women at each stage of need without supply."""
    return funnel_frame(zone_burden_frame(spark, source, edition))


def funnel_frame(z: DataFrame) -> DataFrame:
    """Stages all / high need / no nursery / no support, per district and 'total', from the zone table."""
    hi = F.col("high_need")
    stages = {"all": F.lit(True), "high_need": hi, "no_nursery": hi & (F.col("nurseries_1km") == 0),
              "no_support": hi & (F.col("support_1km") == 0)}
    aggs = []
    for name, cond in stages.items():
        aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"z_{name}"),
                 F.coalesce(F.sum(F.when(cond, F.col("women_15_59"))), F.lit(0)).alias(f"w_{name}")]
    per = z.groupBy("cve_mun").agg(*aggs).unionByName(z.agg(*aggs).withColumn("cve_mun", F.lit("total")))
    stack = ", ".join(f"{i + 1}, '{n}', z_{n}, w_{n}" for i, n in enumerate(stages))
    return per.select("cve_mun", F.expr(f"stack({len(stages)}, {stack})").alias("stage_no", "stage", "zones", "women")) \
        .select("cve_mun", F.col("stage_no").cast("int"), "stage", F.col("zones").cast("bigint"),
                F.col("women").cast("bigint"))


def burden_histogram(spark: SparkSession, source: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Unit bins of unrounded zone burden split by the desert flag, empty bins kept, with the lowest
    high-need burden on every row."""
    z = zone_burden_frame(spark, source, edition)
    counts = z.groupBy(F.floor("burden").cast("int").alias("bin"), "desert").agg(F.count(F.lit(1)).alias("n"))
    span = z.agg(F.floor(F.min("burden")).cast("int").alias("lo"), F.floor(F.max("burden")).cast("int").alias("hi"),
                 F.min(F.when(F.col("high_need"), F.col("burden"))).alias("threshold"))
    # The bin range is bounded by the burden's spread, not by the number of zones.
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("bin"), "threshold") \
        .select("bin", "threshold", F.explode(F.array(F.lit(True), F.lit(False))).alias("desert"))
    out = grid.join(counts, ["bin", "desert"], "left")
    return out.select("bin", "desert", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "threshold")


# Reference SQL for DuckDB: the zone table with a brute-force distance join (independent of the grid).
ZONE_BURDEN_SQL = """
WITH zr AS (
  SELECT trim(ENTIDAD) || lpad(trim(MUN), 3, '0') || trim(LOC) || trim(AGEB) AS cvegeo_ageb,
         lpad(trim(MUN), 3, '0') AS cve_mun, f15 - f60 AS women, (c02 + c35 + dis) AS need, c02 + c35 AS children,
         100.0 * (c02 + c35 + dis) / NULLIF(f15 - f60, 0) AS burden
  FROM (SELECT DISTINCT ENTIDAD, MUN, LOC, AGEB,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_15YMAS_F),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS f15,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_60YMAS_F),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS f60,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_0A2),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS c02,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_3A5),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS c35,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(PCDISC_MOT2),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS dis
    FROM census_zones WHERE trim(NOM_LOC) = 'Total AGEB urbana')
  WHERE f15 - f60 >= 100 AND (c02 + c35 + dis) IS NOT NULL
),
ed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST,
           latitud DESC, longitud DESC) AS rn
    FROM establishments WHERE edicion = '2026_05') WHERE rn = 1
),
sites AS (
  SELECT trim(codigo_act) AS code, latitud AS lat, longitud AS lon,
         trim(cve_ent) || lpad(trim(cve_mun), 3, '0') || trim(cve_loc) || trim(ageb) AS zone
  FROM ed WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0)
),
pts AS (SELECT zone, median(lat) AS lat, median(lon) AS lon FROM sites WHERE zone IS NOT NULL GROUP BY zone),
z AS (SELECT zr.*, pts.lat, pts.lon FROM zr LEFT JOIN pts ON zr.cvegeo_ageb = pts.zone),
cnt AS (
  SELECT z.cvegeo_ageb,
    count(*) FILTER (WHERE s.code IN ('624411','624412')) AS nurseries_1km,
    count(*) FILTER (WHERE s.code IN ('624411','624412','623311','623312','624121','624122')) AS support_1km
  FROM z JOIN sites s ON
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - z.lat) / 2), 2)
      + cos(radians(z.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - z.lon) / 2), 2)))) <= 1.0
  GROUP BY z.cvegeo_ageb
),
thr AS (SELECT quantile_cont(burden, 0.75) AS t FROM z WHERE lat IS NOT NULL)
SELECT z.cvegeo_ageb, z.cve_mun, z.women AS women_15_59, round(z.burden, 1) AS burden, z.lat, z.lon,
  CASE WHEN z.lat IS NULL THEN NULL ELSE coalesce(cnt.nurseries_1km, 0) END AS nurseries_1km,
  CASE WHEN z.lat IS NULL THEN NULL ELSE coalesce(cnt.support_1km, 0) END AS support_1km,
  coalesce(z.lat IS NOT NULL AND z.burden >= thr.t, false) AS high_need,
  coalesce(z.lat IS NOT NULL AND z.burden >= thr.t AND coalesce(cnt.support_1km, 0) = 0, false) AS desert
FROM z LEFT JOIN cnt USING (cvegeo_ageb), thr
"""


# Reference SQL for DuckDB: desert rollup per district and for all zones, over the zone table above.
DESERT_ROLLUP_SQL = f"""
WITH zb AS ({ZONE_BURDEN_SQL}),
g AS (
  SELECT cve_mun, count(*) AS zones, count(*) FILTER (WHERE high_need) AS high_need_zones,
         count(*) FILTER (WHERE desert) AS desert_zones, coalesce(sum(women_15_59) FILTER (WHERE desert), 0) AS women_in_deserts
  FROM zb GROUP BY cve_mun
  UNION ALL
  SELECT 'total', count(*), count(*) FILTER (WHERE high_need), count(*) FILTER (WHERE desert),
         coalesce(sum(women_15_59) FILTER (WHERE desert), 0) FROM zb
)
SELECT cve_mun, zones, high_need_zones, desert_zones, women_in_deserts,
  round(100.0 * desert_zones / NULLIF(high_need_zones, 0), 1) AS pct_of_high_need,
  round(100.0 * desert_zones / zones, 1) AS pct_of_zones
FROM g
"""

# Reference SQL for DuckDB: need funnel stages per district and for all zones.
NEED_FUNNEL_SQL = f"""
WITH zb AS ({ZONE_BURDEN_SQL}),
t AS (SELECT cve_mun, women_15_59, high_need, nurseries_1km, support_1km FROM zb
      UNION ALL SELECT 'total', women_15_59, high_need, nurseries_1km, support_1km FROM zb),
s AS (
  SELECT cve_mun, st.stage_no, st.stage,
    CASE st.stage_no WHEN 1 THEN true WHEN 2 THEN high_need WHEN 3 THEN high_need AND nurseries_1km = 0
                     ELSE high_need AND support_1km = 0 END AS hit, women_15_59
  FROM t, (VALUES (1, 'all'), (2, 'high_need'), (3, 'no_nursery'), (4, 'no_support')) AS st(stage_no, stage)
)
SELECT cve_mun, stage_no, stage, count(*) FILTER (WHERE hit) AS zones, coalesce(sum(women_15_59) FILTER (WHERE hit), 0) AS women
FROM s GROUP BY cve_mun, stage_no, stage
"""

# Reference SQL for DuckDB: sites of each class within 1 km of each zone point, by brute force.
SUPPORT_WITHIN_RADIUS_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST,
             codigo_act DESC NULLS LAST, per_ocu DESC NULLS LAST, cve_ent DESC NULLS LAST, cve_mun DESC NULLS LAST,
             cve_loc DESC NULLS LAST, ageb DESC NULLS LAST, latitud DESC NULLS LAST, longitud DESC NULLS LAST,
             fecha_alta DESC NULLS LAST) AS rn
           FROM establishments WHERE edicion = '2026_05' AND latitud IS NOT NULL AND longitud IS NOT NULL
             AND NOT (latitud = 0 AND longitud = 0)) WHERE rn = 1),
s AS (SELECT trim(codigo_act) AS code, latitud AS lat, longitud AS lon,
             trim(cve_ent) || lpad(trim(cve_mun), 3, '0') || trim(cve_loc) || trim(ageb) AS zone
      FROM e WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0)),
p AS (SELECT zone, median(lat) AS lat, median(lon) AS lon FROM s WHERE zone IS NOT NULL GROUP BY zone),
n AS (SELECT p.zone, s.code FROM p JOIN s ON
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - p.lat) / 2), 2)
          + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) <= 1.0),
k AS (SELECT * FROM (VALUES ('nursery'), ('support'), ('care')) AS v(class))
SELECT p.zone, k.class,
  count(n.code) FILTER (WHERE (k.class = 'nursery' AND n.code IN ('624411','624412'))
    OR (k.class = 'support' AND n.code IN ('624411','624412','623311','623312','624121','624122'))
    OR (k.class = 'care' AND n.code IN ('624411','624412','623311','623312','624121','624122','623111','623112','623211',
                                        '623212','623991','623992','624211','624212'))) AS sites
FROM p CROSS JOIN k LEFT JOIN n ON n.zone = p.zone GROUP BY ALL
"""

# Reference SQL for DuckDB: the zone table with unrounded burden, need, children and the threshold used.
ZONE_FRAME_SQL = ZONE_BURDEN_SQL.replace(
    "round(z.burden, 1) AS burden,", "z.burden AS burden, z.need, z.children, thr.t AS threshold,")

# Reference SQL for DuckDB: high-need and desert flags with the threshold on every row.
FLAG_DESERTS_SQL = f"""
SELECT cvegeo_ageb, burden, threshold, high_need, desert FROM ({ZONE_FRAME_SQL})
"""

# Reference SQL for DuckDB: unit-width burden bins by desert flag, empty bins kept.
BURDEN_HISTOGRAM_SQL = f"""
WITH z AS ({ZONE_FRAME_SQL}),
span AS (SELECT CAST(floor(min(burden)) AS INTEGER) AS lo, CAST(floor(max(burden)) AS INTEGER) AS hi,
                min(burden) FILTER (WHERE high_need) AS threshold FROM z),
grid AS (SELECT unnest(generate_series(lo, hi)) AS bin, threshold FROM span),
g2 AS (SELECT bin, threshold, d.desert FROM grid, (VALUES (true), (false)) AS d(desert))
SELECT g2.bin, g2.desert, count(z.burden) AS n, g2.threshold
FROM g2 LEFT JOIN z ON CAST(floor(z.burden) AS INTEGER) = g2.bin AND z.desert = g2.desert
GROUP BY ALL
"""
