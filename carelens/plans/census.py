"""Census jobs: typing the census file, its levels, and the derived area ratios.

Census counts arrive as text where '*' (suppressed) and 'N/D' mean missing, never 0. The file mixes
state, district, locality and zone (AGEB) rows; ``NOM_LOC`` says which level a row is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.codes import CENSUS_LEVELS
from carelens.functions.expr import decimal_from_text, int_from_text, literal_map, pad_district, ratio, to_decimal
from carelens.session import state_path
from carelens.sources.tables import read_table, write_and_read

COUNT_COLUMNS = ("POBTOT", "POBFEM", "P_0A2", "P_3A5", "P_12YMAS_F", "P_15YMAS_F", "P_60YMAS_F",
                 "PCDISC_MOT2", "PE_INAC_F", "PEA_F", "TOTHOG", "HOGJEF_F")
# Counts of the census profile table, which has the same rows.
PROFILE_COLUMNS = ("P_6A11", "P_12A14", "P_60YMAS", "P_15A17_F", "P_18A24_F", "P_15A49_F", "POCUPADA_F", "PHOGJEF_F", "POBHOG")
KEY_COLUMNS = ("ENTIDAD", "MUN", "LOC", "AGEB")


def level_of(marker) -> "F.Column":
    """Level name of a NOM_LOC marker; an unknown marker fails the job when evaluated."""
    lv = literal_map(CENSUS_LEVELS)[F.trim(marker)]
    return F.when(lv.isNotNull(), lv).otherwise(
        F.raise_error(F.concat(F.lit("unknown census level marker: "), F.coalesce(marker, F.lit("NULL")))))


def area_key(level, ent, mun, loc, ageb):
    """Area key of a census row by its level: state 2, +district 3, +locality 4, +tract 4 characters."""
    e, m, l, a = F.trim(ent), pad_district(mun), F.trim(loc), F.trim(ageb)
    return (F.when(level == "entidad", e)
            .when(level == "municipio", F.concat(e, m))
            .when(level == "localidad", F.concat(e, m, l))
            .otherwise(F.concat(e, m, l, a)))


LEVEL_MARKERS = {v: k for k, v in CENSUS_LEVELS.items()}


def level_key(level: str, ent, mun, loc, ageb):
    """Area key of a row of a known level (no per-row level test)."""
    e, m, l, a = F.trim(ent), pad_district(mun), F.trim(loc), F.trim(ageb)
    return {"entidad": e, "municipio": F.concat(e, m), "localidad": F.concat(e, m, l)}.get(level, F.concat(e, m, l, a))


def typed_census(census: DataFrame, level: str | None = None, counts: tuple[str, ...] = COUNT_COLUMNS) -> DataFrame:
    """Census rows with level, key, district and integer ``counts`` (sentinels as NULL); copies once.

    With ``level`` only that level's rows are kept, selected on the raw marker; without it every row is
    typed and an unknown marker fails the job.
    """
    df = census
    if level is not None:
        df = df.filter(F.trim("NOM_LOC") == LEVEL_MARKERS[level])
    df = df.dropDuplicates(list(KEY_COLUMNS))
    if level is not None:
        nivel, clave = F.lit(level), level_key(level, F.col("ENTIDAD"), F.col("MUN"), F.col("LOC"), F.col("AGEB"))
    else:
        nivel = level_of(F.col("NOM_LOC"))
        clave = None
    cols = [nivel.alias("nivel"), F.trim("ENTIDAD").alias("cve_ent"), pad_district("MUN").alias("cve_mun"),
            F.col("NOM_MUN").alias("nom_mun")]
    cols += [int_from_text(c).alias(c.lower()) for c in counts]
    cols += [decimal_from_text("GRAPROES_F", 4, 2).alias("graproes_f"),
             decimal_from_text("PROM_OCUP", 6, 2).cast("double").alias("prom_ocup"), *[F.col(k) for k in KEY_COLUMNS]]
    if clave is not None:
        cols.append(clave.alias("clave"))
        return df.select(*cols).drop(*KEY_COLUMNS)
    out = df.select(*cols)
    return out.withColumn("clave", area_key(F.col("nivel"), F.col("ENTIDAD"), F.col("MUN"), F.col("LOC"),
                                            F.col("AGEB"))).drop(*KEY_COLUMNS)


def curate_census(census: DataFrame) -> DataFrame:
    """One typed row per census row, split into levels (entidad, municipio, localidad, ageb)."""
    return typed_census(census).select(
        "nivel", "clave", "nom_mun", "pobtot", "pobfem", "p_0a2", "p_3a5", "p_15ymas_f", "p_60ymas_f",
        "pcdisc_mot2", "pe_inac_f", "tothog", "hogjef_f", "graproes_f")


def curate_census_zones(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Typed census table by level. It is written to ``target``, by default under the shared root."""
    out = curate_census(read_table(spark, source, "census_zones"))
    return write_and_read(spark, out, target or state_path(spark, "curated_census", source))


def area_ratios(census: DataFrame, level: str = "ageb", min_women: int | None = 100) -> DataFrame:
    """Unrounded ratios of one census level.

    women = 15+ minus 60+ women; burden = 100 * (children 0-5 + self-care disabled) / women;
    pct_female_head = 100 * female-headed / all households; pct_inactive = 100 * inactive / 12+ women.
    Each is NULL on a NULL input or a zero base. With ``min_women`` only areas with at least that many
    women and a non-null burden are kept.
    """
    t = typed_census(census, level)
    women = F.col("p_15ymas_f") - F.col("p_60ymas_f")
    need = F.col("p_0a2") + F.col("p_3a5") + F.col("pcdisc_mot2")
    out = t.select(
        "clave", "cve_mun", "nom_mun", "pobtot", "p_0a2", "p_3a5", "pcdisc_mot2", "p_60ymas_f", "graproes_f",
        women.alias("women_15_59"), need.alias("need"),
        ratio(need, women, 100.0).alias("burden"),
        ratio("hogjef_f", "tothog", 100.0).alias("pct_female_head"),
        ratio("pe_inac_f", "p_12ymas_f", 100.0).alias("pct_inactive"))
    if min_women is not None:
        out = out.filter((F.col("women_15_59") >= min_women) & F.col("burden").isNotNull())
    return out


def zone_area_ratios(spark: SparkSession, source: str, level: str = "ageb") -> DataFrame:
    """Per area of one level: women 15-59 and the burden, female-head and inactivity ratios (1 place)."""
    r = area_ratios(read_table(spark, source, "census_zones"), level)
    return r.select("clave", F.col("women_15_59").cast("int").alias("women_15_59"),
                    to_decimal("burden", 7, 1).alias("burden"),
                    to_decimal("pct_female_head", 5, 1).alias("pct_female_head"),
                    to_decimal("pct_inactive", 5, 1).alias("pct_inactive"))


def district_names(census: DataFrame) -> DataFrame:
    """District code and name from the census district total rows."""
    t = typed_census(census, "municipio")
    return t.groupBy("cve_mun").agg(F.min("nom_mun").alias("district_name"))


def sql_count(col: str) -> str:
    """DuckDB expression reading a census count: sentinels NULL, through a double, truncated."""
    return f"TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim({col}), ''), '*'), 'N/D') AS DOUBLE)) AS INTEGER)"


# Reference SQL for DuckDB: zone ratios at level 'ageb' (used by the tests as an independent check).
ZONE_AREA_RATIOS_SQL = """
WITH t AS (
  SELECT DISTINCT ENTIDAD, MUN, LOC, AGEB, NOM_LOC,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_15YMAS_F),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS f15,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_60YMAS_F),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS f60,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_0A2),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS c02,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_3A5),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS c35,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(PCDISC_MOT2),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS dis,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(HOGJEF_F),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS jef,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(TOTHOG),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS hog,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(PE_INAC_F),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS inac,
    TRY_CAST(trunc(TRY_CAST(NULLIF(NULLIF(NULLIF(trim(P_12YMAS_F),''),'*'),'N/D') AS DOUBLE)) AS INTEGER) AS f12
  FROM census_zones WHERE trim(NOM_LOC) = 'Total AGEB urbana'
)
SELECT trim(ENTIDAD) || lpad(trim(MUN), 3, '0') || trim(LOC) || trim(AGEB) AS clave,
       f15 - f60 AS women_15_59,
       round(100.0 * (c02 + c35 + dis) / NULLIF(f15 - f60, 0), 1) AS burden,
       round(100.0 * jef / NULLIF(hog, 0), 1) AS pct_female_head,
       round(100.0 * inac / NULLIF(f12, 0), 1) AS pct_inactive
FROM t
WHERE f15 - f60 >= 100 AND (c02 + c35 + dis) IS NOT NULL
"""


def _zones(spark: SparkSession, source: str, min_women: int | None = 100) -> DataFrame:
    return area_ratios(read_table(spark, source, "census_zones"), "ageb", min_women)


def burden_variance_by_district(spark: SparkSession, source: str) -> DataFrame:
    """Share of the variance of zone burden explained by the district (eta squared) and its complement."""
    from carelens.operators.describe import eta_squared

    return eta_squared(_zones(spark, source), "burden", "cve_mun")


def zone_burden_spread(spark: SparkSession, source: str) -> DataFrame:
    """Per district and for all zones: zone burden percentiles 10, 50, 90 and the 90/10 ratio."""
    from carelens.operators.describe import quantile_spread

    return quantile_spread(_zones(spark, source), "burden", "cve_mun")


def approx_burden_quantiles(spark: SparkSession, source: str, rank_error: float = 0.01) -> DataFrame:
    """Approximate zone burden quartiles per district (bounded memory per group), with exact n."""
    from carelens.operators.describe import approx_quantiles

    return approx_quantiles(_zones(spark, source), "burden", "cve_mun", rank_error=rank_error) \
        .select("cve_mun", "q", "value", "n")


def profile_zone_indicators(spark: SparkSession, source: str) -> DataFrame:
    """Profile of burden, female-head and inactivity ratios over all zone rows, with correlation to burden."""
    from carelens.operators.describe import profile_columns

    return profile_columns(_zones(spark, source, None), ["burden", "pct_female_head", "pct_inactive"], "burden")


def impute_zone_features(spark: SparkSession, source: str) -> DataFrame:
    """Zone female-head share, inactivity share and schooling with gaps filled by the district median."""
    from carelens.operators.describe import impute_group_median

    z = _zones(spark, source, None).select("clave", "cve_mun", "pct_female_head", "pct_inactive",
                                           F.col("graproes_f").cast("double").alias("graproes_f"))
    out = impute_group_median(z, ["pct_female_head", "pct_inactive", "graproes_f"], "cve_mun")
    return out.select("clave", "pct_female_head", "pct_inactive", "graproes_f", "imputed")

_TYPED_SQL = f"""
  SELECT DISTINCT ON (ENTIDAD, MUN, LOC, AGEB)
    CASE trim(NOM_LOC) WHEN 'Total de la entidad' THEN 'entidad' WHEN 'Total del municipio' THEN 'municipio'
      WHEN 'Total de la localidad urbana' THEN 'localidad' WHEN 'Total AGEB urbana' THEN 'ageb' END AS nivel,
    trim(ENTIDAD) AS e, lpad(trim(MUN), 3, '0') AS m, trim(LOC) AS l, trim(AGEB) AS a, NOM_MUN AS nom_mun,
    {', '.join(sql_count(c) + ' AS ' + c.lower() for c in COUNT_COLUMNS)},
    TRY_CAST(NULLIF(NULLIF(NULLIF(trim(GRAPROES_F), ''), '*'), 'N/D') AS DECIMAL(4, 2)) AS graproes_f
  FROM census_zones
"""

# Reference SQL for DuckDB: census rows typed and split by level.
CURATE_CENSUS_SQL = f"""
WITH t AS ({_TYPED_SQL})
SELECT nivel, CASE nivel WHEN 'entidad' THEN e WHEN 'municipio' THEN e || m WHEN 'localidad' THEN e || m || l
                         ELSE e || m || l || a END AS clave,
  nom_mun, pobtot, pobfem, p_0a2, p_3a5, p_15ymas_f, p_60ymas_f, pcdisc_mot2, pe_inac_f, tothog, hogjef_f, graproes_f
FROM t
"""

# Reference SQL for DuckDB: zone burden percentiles per district and overall.
ZONE_BURDEN_SPREAD_SQL = f"""
WITH z AS (SELECT m AS cve_mun, 100.0 * (p_0a2 + p_3a5 + pcdisc_mot2) / NULLIF(p_15ymas_f - p_60ymas_f, 0) AS burden
           FROM ({_TYPED_SQL}) WHERE nivel = 'ageb' AND p_15ymas_f - p_60ymas_f >= 100 AND p_0a2 + p_3a5 + pcdisc_mot2 IS NOT NULL),
g AS (SELECT cve_mun, count(*) AS n, quantile_cont(burden, 0.1) AS p10, quantile_cont(burden, 0.5) AS p50,
             quantile_cont(burden, 0.9) AS p90 FROM z GROUP BY cve_mun
      UNION ALL SELECT 'total', count(*), quantile_cont(burden, 0.1), quantile_cont(burden, 0.5), quantile_cont(burden, 0.9) FROM z)
SELECT cve_mun, n, p10, p50, p90, CASE WHEN p10 <> 0 THEN p90 / p10 END AS ratio FROM g
"""

# Reference SQL for DuckDB: share of zone burden variance explained by the district.
BURDEN_VARIANCE_SQL = f"""
WITH z AS (SELECT m AS cve_mun, 100.0 * (p_0a2 + p_3a5 + pcdisc_mot2) / NULLIF(p_15ymas_f - p_60ymas_f, 0) AS burden
           FROM ({_TYPED_SQL}) WHERE nivel = 'ageb' AND p_15ymas_f - p_60ymas_f >= 100 AND p_0a2 + p_3a5 + pcdisc_mot2 IS NOT NULL),
mu AS (SELECT avg(burden) AS mu FROM z),
g AS (SELECT cve_mun, count(*) AS n, avg(burden) AS mg FROM z GROUP BY cve_mun),
s AS (SELECT (SELECT sum(n * (mg - mu) * (mg - mu)) FROM g, mu) AS between_ss,
             (SELECT sum((burden - mu) * (burden - mu)) FROM z, mu) AS total_ss)
SELECT (SELECT count(*) FROM z) AS zones, (SELECT count(*) FROM g) AS districts,
  CASE WHEN total_ss <> 0 THEN between_ss / total_ss END AS eta2, CASE WHEN total_ss <> 0 THEN 1 - between_ss / total_ss END AS within
FROM s
"""

_ZONE_RATIOS_ALL_SQL = f"""
  SELECT e || m || l || a AS clave, m AS cve_mun,
    100.0 * (p_0a2 + p_3a5 + pcdisc_mot2) / NULLIF(p_15ymas_f - p_60ymas_f, 0) AS burden,
    100.0 * hogjef_f / NULLIF(tothog, 0) AS pct_female_head, 100.0 * pe_inac_f / NULLIF(p_12ymas_f, 0) AS pct_inactive,
    CAST(graproes_f AS DOUBLE) AS graproes_f
  FROM ({_TYPED_SQL}) WHERE nivel = 'ageb'
"""

# Reference SQL for DuckDB: zone ratios with gaps filled by the district median.
IMPUTE_ZONE_FEATURES_SQL = f"""
WITH z AS ({_ZONE_RATIOS_ALL_SQL}),
m AS (SELECT cve_mun, quantile_cont(pct_female_head, 0.5) AS mh, quantile_cont(pct_inactive, 0.5) AS mi,
             quantile_cont(graproes_f, 0.5) AS mg FROM z GROUP BY 1)
SELECT clave, coalesce(pct_female_head, mh) AS pct_female_head, coalesce(pct_inactive, mi) AS pct_inactive,
  coalesce(graproes_f, mg) AS graproes_f, pct_female_head IS NULL OR pct_inactive IS NULL OR graproes_f IS NULL AS imputed
FROM z LEFT JOIN m USING (cve_mun)
"""

# Reference SQL for DuckDB: profile of the zone ratios with correlation to burden.
PROFILE_ZONE_SQL = f"""
WITH z AS ({_ZONE_RATIOS_ALL_SQL}),
l AS (SELECT c.column_name, CASE c.column_name WHEN 'burden' THEN burden WHEN 'pct_female_head' THEN pct_female_head
        ELSE pct_inactive END AS v, burden FROM z, (VALUES ('burden'), ('pct_female_head'), ('pct_inactive')) AS c(column_name))
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, avg(v) AS mean, stddev_samp(v) AS stddev,
  min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max,
  corr(v, burden) AS corr_burden
FROM l GROUP BY 1
"""
