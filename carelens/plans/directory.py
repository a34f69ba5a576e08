"""Business-directory jobs: curating editions, zone centroids, keys, extents, capture delays and churn.

The directory has one row per establishment per edition. Rows can repeat, arrive late, carry a trailing
space in the activity code, lack leading zeros in the district code or have missing or (0, 0) positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.codes import CARE_CODES, SUPPORT_CODES
from carelens.functions.expr import (edition_start_date, epoch_seconds, month_start, pad_district, sector_of,
                                     to_decimal, zone_key)
from carelens.session import state_path
from carelens.sources.tables import read_table, write_layer

RAW_COLUMNS = ("id", "edicion", "nom_estab", "raz_social", "codigo_act", "nombre_act", "per_ocu", "cve_ent",
               "cve_mun", "municipio", "cve_loc", "ageb", "latitud", "longitud", "fecha_alta", "capturado_en")


def read_directory(spark: SparkSession, source: str, edition: str | None = None,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """Directory rows, optionally of one edition (the filter reaches the Parquet scan)."""
    df = read_table(spark, source, "establishments")
    if edition is not None:
        df = df.filter(F.col("edicion") == edition)
    if columns is not None:
        df = df.select(*columns)
    return df


def latest_per_id(df: DataFrame, keys: tuple[str, ...] = ("id", "edicion")) -> DataFrame:
    """One row per key: the latest ``capturado_en``, then the greatest ``nom_estab`` (NULL lowest).

    Exact repeats collapse. Remaining ties are broken on the other columns so the pick is
    deterministic. Rows are sorted by key to be compared, so they are dealt out by key first: a task then sorts its
    share of the keys, and not all that it has read from a file.
    """
    order = ["capturado_en", "nom_estab"] if "nom_estab" in df.columns else ["capturado_en"]
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.repartition(*keys).groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def valid_position(lat: Column, lon: Column) -> Column:
    """Both coordinates present and not the (0, 0) placeholder."""
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def curate(df: DataFrame) -> DataFrame:
    """Typed, deduplicated directory with zone key, positions, registration month and care classes."""
    d = latest_per_id(df)
    code = F.trim("codigo_act")
    ok = valid_position(F.col("latitud"), F.col("longitud"))
    is_care = code.isin(list(CARE_CODES))
    return d.select(
        "id", "edicion", "nom_estab", code.alias("codigo_act"), "per_ocu",
        pad_district("cve_mun").alias("cve_mun"),
        zone_key(F.col("cve_ent"), F.col("cve_mun"), F.col("cve_loc"), F.col("ageb")).alias("cvegeo_ageb"),
        F.when(ok, F.col("latitud")).alias("lat"), F.when(ok, F.col("longitud")).alias("lon"),
        month_start("fecha_alta").alias("alta_mes"),
        is_care.alias("es_cuidado"),
        F.when(is_care, sector_of(code)).alias("sector"),
        code.isin(list(SUPPORT_CODES)).alias("es_respaldo"),
        F.col("fecha_alta").alias("_fecha_alta_raw"),
    )


CURATED_COLUMNS = ("id", "edicion", "nom_estab", "codigo_act", "per_ocu", "cve_mun", "cvegeo_ageb", "lat", "lon",
                   "alta_mes", "es_cuidado", "sector", "es_respaldo")


def quarantine(curated: DataFrame) -> DataFrame:
    """Curated rows that cannot be used as they are, with the reason."""
    reason = (F.when(F.col("_fecha_alta_raw").isNotNull() & F.col("alta_mes").isNull(), F.lit("fecha_alta_invalida"))
              .when(F.col("lat").isNull(), F.lit("sin_coordenadas")))
    return curated.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "id", "edicion", "reason", F.col("_fecha_alta_raw").alias("fecha_alta"))


def curate_establishments(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Curated establishment table, one row per (id, edition).

    The table is written to ``<target>/establishments`` (contents replaced, schema kept) and unusable rows to
    ``<target>/quarantine`` with their reason. ``target`` is a folder under the shared root by default.
    """
    target = target or state_path(spark, "curated_directory", source)
    cur = curate(read_directory(spark, source)).persist()
    write_layer(spark, cur.select(*CURATED_COLUMNS), f"{target}/establishments", "refill")
    quarantine(cur).write.mode("overwrite").parquet(f"{target}/quarantine")
    cur.unpersist()
    return spark.read.parquet(f"{target}/establishments")


def edition_sites(spark: SparkSession, source: str, edition: str | None) -> DataFrame:
    """Curated rows (one per id and edition), optionally of one edition."""
    cols = ("id", "edicion", "nom_estab", "codigo_act", "per_ocu", "cve_ent", "cve_mun", "cve_loc", "ageb",
            "latitud", "longitud", "fecha_alta", "capturado_en")
    return curate(read_directory(spark, source, edition, cols))


def located_sites(spark: SparkSession, source: str, edition: str | None = None) -> DataFrame:
    """Curated rows among those with a valid position: an id whose latest capture lacks one keeps its last known."""
    cols = ("id", "edicion", "nom_estab", "codigo_act", "per_ocu", "cve_ent", "cve_mun", "cve_loc", "ageb",
            "latitud", "longitud", "fecha_alta", "capturado_en")
    rows = read_directory(spark, source, edition, cols)
    return curate(rows.filter(valid_position(F.col("latitud"), F.col("longitud"))))


def centroids(curated: DataFrame) -> DataFrame:
    """Per (edition, zone): median latitude and longitude of located rows, and how many were used.

    The medians are exact; they are found through a quantile sketch and a narrow value bracket, so a zone
    holding a large share of the directory needs no more memory than a small one.
    """
    from carelens.operators.quantiles import exact_quantiles

    located = curated.filter(F.col("lat").isNotNull() & F.col("cvegeo_ageb").isNotNull()) \
        .select("edicion", F.col("cvegeo_ageb").alias("zone"), "lat", "lon")
    keys = ["edicion", "zone"]
    q = exact_quantiles(_axes(located, keys), "v", keys + ["axis"], [0.5])
    return q.groupBy(*keys).agg(F.max(F.when(F.col("axis") == "lat", F.col("q0"))).alias("lat"),
                                F.max(F.when(F.col("axis") == "lon", F.col("q0"))).alias("lon"),
                                F.max("n").alias("n"))


def _axes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Latitude and longitude as (axis, v) rows, so one quantile pass serves both."""
    return df.select(*keys, F.inline(F.array(F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("v")),
                                             F.struct(F.lit("lon").alias("axis"), F.col("lon").alias("v")))))


def zone_centroids(spark: SparkSession, source: str, edition: str | None = None) -> DataFrame:
    """Per zone and edition, the per-axis median position of all geocoded establishments in the zone."""
    return centroids(located_sites(spark, source, edition))


def orphan_zone_keys(spark: SparkSession, source: str) -> DataFrame:
    """Every directory row with its zone key kept only when it is a census zone key."""
    from carelens.plans.census import typed_census

    d = read_directory(spark, source, columns=("id", "edicion", "cve_ent", "cve_mun", "cve_loc", "ageb"))
    d = d.withColumn("zone", zone_key(F.col("cve_ent"), F.col("cve_mun"), F.col("cve_loc"), F.col("ageb")))
    zones = (typed_census(read_table(spark, source, "census_zones"), "ageb")
             .select(F.col("clave").alias("zone")).distinct().withColumn("known", F.lit(True)))
    j = d.join(zones, "zone", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    return j.select("id", "edicion", F.when(known, F.col("zone")).alias("zone_checked"), known.alias("known"))


def district_map_extent(spark: SparkSession, source: str) -> DataFrame:
    """Per edition and district: 2nd-98th percentile box of positions and its centre."""
    from carelens.operators.quantiles import exact_quantiles

    d = located_sites(spark, source).select("edicion", "cve_mun", "lat", "lon")
    keys = ["edicion", "cve_mun"]
    # Exact quantiles with bounded memory: the largest district holds about a third of the directory.
    q = exact_quantiles(_axes(d, keys), "v", keys + ["axis"], [0.02, 0.98])
    g = q.groupBy(*keys).agg(*[F.max(F.when(F.col("axis") == a, F.col(f"q{i}"))).alias(f"{a}_{b}")
                               for a in ("lat", "lon") for i, b in enumerate(("lo", "hi"))], F.max("n").alias("n"))
    return g.select("edicion", "cve_mun", "lat_lo", "lat_hi", "lon_lo", "lon_hi",
                    ((F.col("lat_lo") + F.col("lat_hi")) / 2).alias("lat_c"),
                    ((F.col("lon_lo") + F.col("lon_hi")) / 2).alias("lon_c"), F.col("n").cast("bigint"))


def late_captures_report(spark: SparkSession, source: str, late_days: int = 60) -> DataFrame:
    """Per edition: rows, rows captured more than ``late_days`` after the edition month began, share, max delay."""
    d = read_directory(spark, source, columns=("edicion", "capturado_en"))
    start = F.unix_date(edition_start_date(F.col("edicion"))).cast("double") * 86400.0
    delay_days = (epoch_seconds("capturado_en") - start) / 86400.0
    g = d.groupBy("edicion").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_days > late_days).alias("late_rows"),
        F.max(delay_days).alias("_max_delay"))
    return g.select("edicion", "rows", "late_rows",
                    to_decimal(F.col("late_rows") * 100.0 / F.col("rows"), 5, 2).alias("late_pct"),
                    F.floor("_max_delay").cast("int").alias("max_delay_days"))


def establishment_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Per edition and district: establishments present, new since the previous edition, and gone.

    Each (id, edition) is tagged with whether the id is in the previous and the next edition, using a
    window over the id's editions (rows of one establishment only, so no group is large). Gone rows are
    counted in the next edition, in the district the id had before it left.
    """
    d = edition_sites(spark, source, None).select("id", "edicion", "cve_mun")
    eds = d.select("edicion").distinct()
    w_ed = Window.orderBy("edicion")
    # Editions are few (one per published directory), so ranking them in one partition is cheap.
    ranked = eds.withColumn("ed_no", F.row_number().over(w_ed)).withColumn("next_ed", F.lead("edicion").over(w_ed))
    x = d.join(ranked, "edicion").withColumn("cve_mun", pad_district("cve_mun"))
    w_id = Window.partitionBy("id").orderBy("ed_no")
    x = x.withColumn("prev_no", F.lag("ed_no").over(w_id)).withColumn("next_no", F.lead("ed_no").over(w_id))
    present = x.groupBy("edicion", "cve_mun").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("prev_no").isNull() | (F.col("prev_no") != F.col("ed_no") - 1)).alias("new"))
    gone = (x.filter(F.col("next_ed").isNotNull() & (F.col("next_no").isNull() | (F.col("next_no") != F.col("ed_no") + 1)))
            .groupBy(F.col("next_ed").alias("edicion"), "cve_mun").agg(F.count(F.lit(1)).alias("gone")))
    out = present.join(gone, ["edicion", "cve_mun"], "full")
    return out.select("edicion", "cve_mun", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                      F.coalesce("new", F.lit(0)).cast("bigint").alias("new"),
                      F.coalesce("gone", F.lit(0)).cast("bigint").alias("gone"))


def approx_distinct_by_district(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Per edition and district, a HyperLogLog++ estimate of distinct establishments (relative error ``rsd``)."""
    d = read_directory(spark, source, columns=("id", "edicion", "cve_mun"))
    return d.groupBy("edicion", pad_district("cve_mun").alias("cve_mun")).agg(
        F.approx_count_distinct("id", rsd).alias("approx_ids"))


def care_rows(spark: SparkSession, source: str, edition: str | None = None) -> DataFrame:
    """Curated care rows (the fourteen care codes) with their type and sector."""
    from carelens.functions.expr import code_type

    d = edition_sites(spark, source, edition).filter(F.col("es_cuidado"))
    return d.withColumn("type", code_type("codigo_act"))


def facility_type_sector_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Per edition: care establishments by type with private, public and total columns, plus a Total row."""
    d = care_rows(spark, source)
    g = d.groupBy("edicion", "type").agg(
        F.count_if(F.col("sector") == "Privado").alias("privado"),
        F.count_if(F.col("sector") == "Público").alias("publico"))
    tot = g.groupBy("edicion").agg(F.sum("privado").alias("privado"), F.sum("publico").alias("publico")) \
        .withColumn("type", F.lit("Total"))
    # Every edition with any care row gets every type, absent cells 0.
    from carelens.functions.codes import CARE_TYPE_BY_PREFIX

    types = F.array(*[F.lit(t) for t in CARE_TYPE_BY_PREFIX.values()])
    grid = g.select("edicion").distinct().withColumn("type", F.explode(types))
    full = grid.join(g, ["edicion", "type"], "left").select(
        "edicion", "type", F.coalesce("privado", F.lit(0)).alias("privado"),
        F.coalesce("publico", F.lit(0)).alias("publico"))
    out = full.unionByName(tot.select("edicion", "type", "privado", "publico"))
    return out.select("edicion", "type", F.col("privado").cast("bigint").alias("privado"),
                      F.col("publico").cast("bigint").alias("publico"),
                      (F.col("privado") + F.col("publico")).cast("bigint").alias("total"))


def facility_size_crosstab(spark: SparkSession, source: str, edition: str = "2026_05") -> DataFrame:
    """Care establishments of one edition by type and staff band, with the share having at most ten staff."""
    from carelens.functions.codes import STAFF_BANDS

    d = care_rows(spark, source, edition)
    bands = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(i + 1).alias("band_no")) for i, b in enumerate(STAFF_BANDS)])
    counts = d.groupBy("type", F.col("per_ocu").alias("band")).agg(F.count(F.lit(1)).alias("n"))
    grid = d.select("type").distinct().select("type", F.inline(bands))
    full = grid.join(counts, ["type", "band"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("type")
    small = F.sum(F.when(F.col("band_no") <= 2, F.col("n")).otherwise(0)).over(w)
    allb = F.sum("n").over(w)
    return full.select("type", "band", "band_no", "n",
                       to_decimal(F.try_divide(small * 100.0, F.when(allb > 0, allb)), 5, 1).alias("small_pct"))


MERGE_COLUMNS = ("id", "edicion", "capturado_en", "nom_estab", "codigo_act", "latitud", "longitud")


def merge_late_captures(spark: SparkSession, source: str, batches: int = 4, target: str | None = None) -> DataFrame:
    """Upsert directory captures into a table keyed by (id, edition), batch by batch in capture order.

    Later or repeated arrivals replace older versions: the row with the greatest ``capturado_en`` wins, then
    the greatest ``nom_estab``. Each merge commits a new version of the target (see
    :mod:`carelens.sources.merge`), so replaying a batch changes nothing and a stop loses no merge.
    """
    from carelens.sources.merge import upsert

    target = target or state_path(spark, "merged_captures", source)
    d = read_directory(spark, source, columns=MERGE_COLUMNS)
    secs = d.select(F.unix_micros("capturado_en").alias("_us"))
    cuts = secs.approxQuantile("_us", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
    bounds = [None] + [int(c) for c in cuts] + [None]
    out = None
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        us = F.unix_micros("capturado_en")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us >= lo)
        if hi is not None:
            cond = cond & (us < hi)
        if lo is None:
            # Rows without a capture time are the oldest: any dated version replaces them.
            cond = cond | us.isNull()
        out = upsert(spark, target, d.filter(cond), latest_per_id)
    return out.select("id", "edicion", "capturado_en", "codigo_act", "latitud", "longitud")


# Reference SQL for DuckDB: one row per (id, edition), the latest capture winning (shared by the checks below).
_LATEST_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, edicion ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST,
           codigo_act DESC NULLS LAST, per_ocu DESC NULLS LAST, cve_ent DESC NULLS LAST, cve_mun DESC NULLS LAST,
           cve_loc DESC NULLS LAST, ageb DESC NULLS LAST, latitud DESC NULLS LAST, longitud DESC NULLS LAST,
           fecha_alta DESC NULLS LAST) AS rn
    FROM establishments) WHERE rn = 1
"""
# The same among rows with a valid position.
_LATEST_LOCATED_SQL = _LATEST_SQL.replace(
    "FROM establishments)", "FROM establishments WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0))")

# Reference SQL for DuckDB: per-axis median position of located establishments per zone and edition.
ZONE_CENTROIDS_SQL = f"""
WITH e AS ({_LATEST_LOCATED_SQL})
SELECT edicion, trim(cve_ent) || lpad(trim(cve_mun), 3, '0') || trim(cve_loc) || trim(ageb) AS zone,
       median(latitud) AS lat, median(longitud) AS lon, count(*) AS n
FROM e
WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0)
  AND ageb IS NOT NULL AND cve_loc IS NOT NULL AND cve_ent IS NOT NULL AND cve_mun IS NOT NULL
GROUP BY ALL
"""

# Reference SQL for DuckDB: robust bounding box of positions per edition and district.
DISTRICT_MAP_EXTENT_SQL = f"""
WITH e AS ({_LATEST_LOCATED_SQL})
SELECT edicion, lpad(trim(cve_mun), 3, '0') AS cve_mun,
  quantile_cont(latitud, 0.02) AS lat_lo, quantile_cont(latitud, 0.98) AS lat_hi,
  quantile_cont(longitud, 0.02) AS lon_lo, quantile_cont(longitud, 0.98) AS lon_hi,
  (quantile_cont(latitud, 0.02) + quantile_cont(latitud, 0.98)) / 2 AS lat_c,
  (quantile_cont(longitud, 0.02) + quantile_cont(longitud, 0.98)) / 2 AS lon_c, count(*) AS n
FROM e WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0)
GROUP BY ALL
"""

# Reference SQL for DuckDB: rows captured more than 60 days after the edition month began.
LATE_CAPTURES_SQL = """
WITH d AS (
  SELECT edicion, epoch(capturado_en) - epoch(make_timestamp(CAST(substr(edicion, 1, 4) AS INTEGER),
         CAST(substr(edicion, 6, 2) AS INTEGER), 1, 0, 0, 0)) AS secs FROM establishments
)
SELECT edicion, count(*) AS rows, count(*) FILTER (WHERE secs > 60 * 86400) AS late_rows,
  round(100.0 * count(*) FILTER (WHERE secs > 60 * 86400) / count(*), 2) AS late_pct,
  CAST(floor(max(secs) / 86400.0) AS INTEGER) AS max_delay_days
FROM d GROUP BY edicion
"""

# Reference SQL for DuckDB: establishments present, new and gone per edition and district.
ESTABLISHMENT_LIFECYCLE_SQL = f"""
WITH e AS (SELECT id, edicion, lpad(trim(cve_mun), 3, '0') AS cve_mun FROM ({_LATEST_SQL})),
eds AS (SELECT edicion, row_number() OVER (ORDER BY edicion) AS k FROM (SELECT DISTINCT edicion FROM e)),
x AS (SELECT e.*, eds.k FROM e JOIN eds USING (edicion)),
present AS (
  SELECT x.edicion, x.cve_mun, count(*) AS present,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM x p WHERE p.id = x.id AND p.k = x.k - 1)) AS new
  FROM x GROUP BY ALL
),
gone AS (
  SELECT n.edicion, x.cve_mun, count(*) AS gone
  FROM x JOIN eds n ON n.k = x.k + 1
  WHERE NOT EXISTS (SELECT 1 FROM x q WHERE q.id = x.id AND q.k = x.k + 1)
  GROUP BY ALL
)
SELECT coalesce(p.edicion, g.edicion) AS edicion, coalesce(p.cve_mun, g.cve_mun) AS cve_mun,
  coalesce(p.present, 0) AS present, coalesce(p.new, 0) AS new, coalesce(g.gone, 0) AS gone
FROM present p FULL JOIN gone g ON p.edicion = g.edicion AND p.cve_mun = g.cve_mun
"""

# Reference SQL for DuckDB: care establishments by type with private, public and total columns.
FACILITY_TYPE_SECTOR_SQL = f"""
WITH e AS (SELECT edicion, trim(codigo_act) AS c FROM ({_LATEST_SQL})
           WHERE trim(codigo_act) IN ('624411','624412','623311','623312','624121','624122','623111','623112',
                                      '623211','623212','623991','623992','624211','624212')),
t AS (SELECT edicion, CASE substr(c, 1, 5) WHEN '62441' THEN 'Guardería' WHEN '62331' THEN 'Residencia / asilo'
        WHEN '62412' THEN 'Centro de día' WHEN '62311' THEN 'Residencia con enfermería'
        WHEN '62321' THEN 'Residencia discapacidad intelectual' WHEN '62399' THEN 'Orfanato / residencia asistencial'
        ELSE 'Comedor comunitario' END AS type, substr(c, 6, 1) = '2' AS pub FROM e),
types AS (SELECT * FROM (VALUES ('Guardería'), ('Residencia / asilo'), ('Centro de día'), ('Residencia con enfermería'),
        ('Residencia discapacidad intelectual'), ('Orfanato / residencia asistencial'), ('Comedor comunitario')) AS v(type)),
grid AS (SELECT DISTINCT t.edicion, types.type FROM t, types),
cells AS (SELECT g.edicion, g.type, count(t.type) FILTER (WHERE NOT t.pub) AS privado, count(t.type) FILTER (WHERE t.pub) AS publico
          FROM grid g LEFT JOIN t ON g.edicion = t.edicion AND g.type = t.type GROUP BY ALL)
SELECT edicion, type, privado, publico, privado + publico AS total FROM cells
UNION ALL
SELECT edicion, 'Total', sum(privado), sum(publico), sum(privado + publico) FROM cells GROUP BY edicion
"""

# Reference SQL for DuckDB: directory rows with zone keys checked against census zones.
ORPHAN_ZONE_KEYS_SQL = """
WITH z AS (SELECT DISTINCT trim(ENTIDAD) || lpad(trim(MUN), 3, '0') || trim(LOC) || trim(AGEB) AS zone
           FROM census_zones WHERE trim(NOM_LOC) = 'Total AGEB urbana'),
d AS (SELECT id, edicion, trim(cve_ent) || lpad(trim(cve_mun), 3, '0') || trim(cve_loc) || trim(ageb) AS zone FROM establishments)
SELECT d.id, d.edicion, CASE WHEN z.zone IS NOT NULL THEN d.zone END AS zone_checked, z.zone IS NOT NULL AS known
FROM d LEFT JOIN z ON d.zone = z.zone
"""

# Reference SQL for DuckDB: care establishments of the 2026_05 edition by type and staff band.
FACILITY_SIZE_SQL = f"""
WITH e AS (SELECT trim(codigo_act) AS c, per_ocu FROM ({_LATEST_SQL}) WHERE edicion = '2026_05'
           AND trim(codigo_act) IN ('624411','624412','623311','623312','624121','624122','623111','623112',
                                    '623211','623212','623991','623992','624211','624212')),
t AS (SELECT CASE substr(c, 1, 5) WHEN '62441' THEN 'Guardería' WHEN '62331' THEN 'Residencia / asilo'
        WHEN '62412' THEN 'Centro de día' WHEN '62311' THEN 'Residencia con enfermería'
        WHEN '62321' THEN 'Residencia discapacidad intelectual' WHEN '62399' THEN 'Orfanato / residencia asistencial'
        ELSE 'Comedor comunitario' END AS type, per_ocu FROM e),
b AS (SELECT * FROM (VALUES ('0 a 5 personas', 1), ('6 a 10 personas', 2), ('11 a 30 personas', 3), ('31 a 50 personas', 4),
        ('51 a 100 personas', 5), ('101 a 250 personas', 6), ('251 y más personas', 7)) AS v(band, band_no)),
g AS (SELECT ty.type, b.band, b.band_no, count(t.type) AS n
      FROM (SELECT DISTINCT type FROM t) ty CROSS JOIN b LEFT JOIN t ON t.type = ty.type AND t.per_ocu = b.band GROUP BY ALL)
SELECT type, band, band_no, n,
  round(100.0 * sum(n) FILTER (WHERE band_no <= 2) OVER (PARTITION BY type) / NULLIF(sum(n) OVER (PARTITION BY type), 0), 1) AS small_pct
FROM g
"""

# Reference SQL for DuckDB: the curated directory, one row per (id, edition).
CURATE_ESTABLISHMENTS_SQL = f"""
WITH e AS ({_LATEST_SQL}),
c AS (SELECT *, trim(codigo_act) AS code, NOT (latitud IS NOT NULL AND longitud IS NOT NULL AND NOT (latitud = 0 AND longitud = 0)) AS bad,
             regexp_extract(trim(fecha_alta), '^(\\d{{4}})-(\\d{{1,2}})$', 1) AS y, regexp_extract(trim(fecha_alta), '^(\\d{{4}})-(\\d{{1,2}})$', 2) AS m
      FROM e)
SELECT id, edicion, nom_estab, code AS codigo_act, per_ocu, lpad(trim(cve_mun), 3, '0') AS cve_mun,
  trim(cve_ent) || lpad(trim(cve_mun), 3, '0') || trim(cve_loc) || trim(ageb) AS cvegeo_ageb,
  CASE WHEN bad THEN NULL ELSE latitud END AS lat, CASE WHEN bad THEN NULL ELSE longitud END AS lon,
  CASE WHEN y <> '' AND TRY_CAST(m AS INTEGER) BETWEEN 1 AND 12 THEN make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), 1) END AS alta_mes,
  code IN ('624411','624412','623311','623312','624121','624122','623111','623112','623211','623212','623991','623992','624211','624212') AS es_cuidado,
  CASE WHEN code IN ('624411','624412','623311','623312','624121','624122','623111','623112','623211','623212','623991','623992','624211','624212')
       THEN CASE WHEN substr(code, 6, 1) = '2' THEN 'Público' ELSE 'Privado' END END AS sector,
  code IN ('624411','624412','623311','623312','624121','624122') AS es_respaldo
FROM c
"""

# Reference SQL for DuckDB: the merged captures, the newest row per (id, edition).
MERGE_CAPTURES_SQL = """
SELECT id, edicion, capturado_en, codigo_act, latitud, longitud FROM (
  SELECT *, row_number() OVER (PARTITION BY id, edicion ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST,
         codigo_act DESC NULLS LAST, latitud DESC NULLS LAST, longitud DESC NULLS LAST) AS rn FROM establishments)
WHERE rn = 1
"""
