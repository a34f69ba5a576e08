"""Time-use and carer survey jobs: participation, hours, gaps, group profiles and household features.

The time-use survey has one row per household member with a person weight ``fac_per`` (NULL below
age 12) and weekly hours per activity. The carer survey is weighted by ``fac_cui``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.codes import (ACTIVITY_STATUS, AGE_BAND_EDGES, AGE_BAND_LABELS, SCHOOLING_BASE_YEARS, SCHOOLING_CAP,
                                      SEX_NAMES, TIME_USE_ACTIVITIES)
from carelens.functions.expr import literal_map, to_decimal, with_labels
from carelens.operators.survey import (activity_rates, activity_sums, multi_response, rollup_sums,
                                       weighted_distribution, weighted_median)
from carelens.session import state_path
from carelens.sources.tables import read_table, write_and_read

CITY = "09"
SEX_LABELS = {"1": "hombres", "2": "mujeres"}
ACTIVITIES = list(TIME_USE_ACTIVITIES)


def persons(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "survey_persons")


def distinct_persons(df: DataFrame) -> DataFrame:
    """One row per (household, member): repeated survey rows are copies."""
    return df.dropDuplicates(["llavehog", "n_ren"])


def time_use_indicators(spark: SparkSession, source: str) -> DataFrame:
    """Weighted participation, participant mean hours and n per scope (nation, city), sex and activity."""
    p = persons(spark, source).filter(F.col("fac_per").isNotNull() & F.col("sexo").isin(list(SEX_LABELS)))
    sums = p.groupBy((F.col("cve_ent") == CITY).alias("_city"), "sexo").agg(*activity_sums(ACTIVITIES, "fac_per"))
    nation = rollup_sums(sums, ACTIVITIES, ["sexo"]).withColumn("scope", F.lit("nacional"))
    city = sums.filter("_city").drop("_city").withColumn("scope", F.lit("ciudad"))
    r = activity_rates(nation.unionByName(city), ACTIVITIES, ["scope", "sexo"])
    return r.select("scope", literal_map(SEX_LABELS)[F.col("sexo")].alias("sex"), "activity",
                    to_decimal("pct", 5, 1).alias("pct_participa"), to_decimal("mean_participants", 6, 1).alias("mean_hours"),
                    F.col("n").cast("bigint").alias("n"), (F.col("n") < 100).alias("low_precision"))


def build_time_use_indicators(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The time-use indicators, written to ``target`` (by default a folder under the shared root)."""
    return write_and_read(spark, time_use_indicators(spark, source), target or state_path(spark, "time_use_indicators", source))


def weighted_participation(spark: SparkSession, source: str) -> DataFrame:
    """Per state, sex and activity: weighted participation, population mean and participant mean hours."""
    p = persons(spark, source).filter(F.col("fac_per") > 0)
    sums = p.groupBy("cve_ent", "sexo").agg(*activity_sums(ACTIVITIES, "fac_per"))
    r = activity_rates(sums, ACTIVITIES, ["cve_ent", "sexo"])
    return r.select("cve_ent", "sexo", "activity", "pct", "mean_all", "mean_participants")


def women_men_gap(spark: SparkSession, source: str) -> DataFrame:
    """City women against men per activity, as ratios of rounded participant means and of population means."""
    p = persons(spark, source).filter((F.col("cve_ent") == CITY) & F.col("fac_per").isNotNull()
                                      & F.col("sexo").isin("1", "2"))
    sums = p.groupBy("sexo").agg(*activity_sums(ACTIVITIES, "fac_per"))
    r = activity_rates(sums, ACTIVITIES, ["sexo"])
    g = r.groupBy("activity").agg(
        F.max(F.when(F.col("sexo") == "2", F.col("pct"))).alias("pct_w"),
        F.max(F.when(F.col("sexo") == "2", F.col("mean_participants"))).alias("mp_w"),
        F.max(F.when(F.col("sexo") == "1", F.col("mean_participants"))).alias("mp_m"),
        F.max(F.when(F.col("sexo") == "2", F.col("mean_all"))).alias("ma_w"),
        F.max(F.when(F.col("sexo") == "1", F.col("mean_all"))).alias("ma_m"),
        F.max(F.when(F.col("sexo") == "2", F.col("n"))).alias("n_w"))
    hw, hm = to_decimal("mp_w", 6, 1), to_decimal("mp_m", 6, 1)
    ratio = F.try_divide(hw.cast("double"), F.when(hm != 0, hm.cast("double")))
    pc = F.try_divide(F.col("ma_w"), F.when(F.col("ma_m") != 0, F.col("ma_m")))
    return g.select("activity", to_decimal("pct_w", 5, 1).alias("pct_women"), hw.alias("hours_women"),
                    hm.alias("hours_men"), to_decimal(ratio, 6, 2).alias("ratio"),
                    to_decimal(pc, 6, 2).alias("per_capita_ratio"),
                    F.coalesce("n_w", F.lit(0)).cast("bigint").alias("n_women"))


def double_workday(spark: SparkSession, source: str) -> DataFrame:
    """Weekly market, domestic and care hours of city women and men aged 15+, total and the unpaid gap."""
    comps = ["activ_merc", "trab_no_rem_hog", "trab_no_rem_cuid_hog"]
    p = persons(spark, source).filter((F.col("cve_ent") == CITY) & F.col("fac_per").isNotNull()
                                      & (F.col("edad") >= 15) & F.col("sexo").isin("1", "2"))
    grupo = F.when(F.col("sexo") == "2", F.lit("mujeres")).otherwise(F.lit("hombres"))
    means = [F.try_divide(F.sum(F.when(F.col(c).isNotNull(), F.col("fac_per") * F.col(c))),
                          F.sum(F.when(F.col(c).isNotNull(), F.col("fac_per")))).alias(c) for c in comps]
    g = p.groupBy(grupo.alias("grupo")).agg(*means, F.count(F.lit(1)).alias("n"))
    unpaid = F.col("trab_no_rem_hog") + F.col("trab_no_rem_cuid_hog")
    w = Window.partitionBy()  # two rows only
    gap = F.max(F.when(F.col("grupo") == "mujeres", unpaid)).over(w) - F.max(F.when(F.col("grupo") == "hombres", unpaid)).over(w)
    total = F.col("activ_merc") + F.col("trab_no_rem_hog") + F.col("trab_no_rem_cuid_hog")
    return g.select("grupo", to_decimal("activ_merc", 6, 1).alias("market"), to_decimal("trab_no_rem_hog", 6, 1).alias("domestic"),
                    to_decimal("trab_no_rem_cuid_hog", 6, 1).alias("care"), to_decimal(total, 6, 1).alias("total"),
                    F.col("n").cast("bigint"), to_decimal(gap, 6, 1).alias("unpaid_gap"))


def age_band(edad) -> "F.Column":
    """Right-closed age bands on 11, 17, 29, 44, 59, 120; outside is NULL."""
    e = F.col(edad) if isinstance(edad, str) else edad
    expr = None
    for lo, hi, lab in zip(AGE_BAND_EDGES[:-1], AGE_BAND_EDGES[1:], AGE_BAND_LABELS):
        cond = (e > lo) & (e <= hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def care_group_frame(spark: SparkSession, source: str) -> DataFrame:
    """Unrounded women's care hours and participation per (dimension, group)."""
    y = "trab_no_rem_cuid_hog"
    p = persons(spark, source).filter((F.col("sexo") == "2") & F.col("fac_per").isNotNull())
    dims = F.array(
        F.struct(F.lit("edad").alias("dimension"), age_band("edad").alias("grupo")),
        F.struct(F.lit("tloc").alias("dimension"), F.col("tloc").alias("grupo")),
        F.struct(F.lit("cond_aee").alias("dimension"), F.col("cond_aee").alias("grupo")),
        F.struct(F.lit("niv").alias("dimension"), F.col("niv").alias("grupo")))
    x = p.select(F.inline(dims), "fac_per", y).filter(F.col("grupo").isNotNull())
    g = x.groupBy("dimension", "grupo").agg(
        F.try_divide(F.sum(F.when(F.col(y) > 0, F.col("fac_per") * F.col(y))), F.sum(F.when(F.col(y) > 0, F.col("fac_per")))).alias("mean_hours"),
        F.try_divide(F.coalesce(F.sum(F.when(F.col(y) > 0, F.col("fac_per"))), F.lit(0.0)) * 100.0, F.sum("fac_per")).alias("pct"),
        F.count(F.lit(1)).alias("n"))
    return g


def care_hours_by_group(spark: SparkSession, source: str, min_n: int = 60) -> DataFrame:
    """Women's care hours and participation by age band, locality type, activity status and schooling."""
    g = care_group_frame(spark, source)
    return g.select("dimension", "grupo", to_decimal("mean_hours", 6, 1).alias("mean_hours"),
                    to_decimal("pct", 5, 1).alias("pct"), F.col("n").cast("bigint"), (F.col("n") >= min_n).alias("reliable"))


def reliable_extremes(spark: SparkSession, source: str, min_n: int = 100) -> DataFrame:
    """Per dimension: highest and lowest mean care hours among groups with enough sample."""
    from carelens.operators.ranking import reliable_extremes as extremes

    return extremes(care_group_frame(spark, source), "dimension", "grupo", "mean_hours", "n", min_n)


def weighted_median_care_hours(spark: SparkSession, source: str) -> DataFrame:
    """Weighted median weekly care hours of participants per state and sex (no interpolation)."""
    y = "trab_no_rem_cuid_hog"
    p = persons(spark, source).filter((F.col(y) > 0) & (F.col("fac_per") > 0))
    m = weighted_median(p, y, "fac_per", ["cve_ent", "sexo"])
    return m.select("cve_ent", "sexo", F.col("median").alias("median_hours"), F.col("n").cast("bigint"))


def household_composition_frame(df: DataFrame) -> DataFrame:
    """Per distinct person: household counts by age band and disability, size and female head.

    Window aggregates over the household key give every member its household's values with a single
    shuffle and no join back; households are small groups.
    """
    d = distinct_persons(df)
    h = Window.partitionBy("llavehog")
    e = F.col("edad")

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).over(h).cast("int")

    head_f = F.max(F.when((F.col("paren") == "1") & (F.col("sexo") == "2"), 1).otherwise(0)).over(h).cast("int")
    return d.select("*", cnt(e.between(0, 5)).alias("n_0a5"), cnt(e.between(6, 14)).alias("n_6a14"),
                    cnt(e >= 60).alias("n_60mas"), cnt(F.col("p3_6_6") == "1").alias("n_disc"),
                    F.count(F.lit(1)).over(h).cast("int").alias("size"), head_f.alias("female_head"))


def household_composition(spark: SparkSession, source: str) -> DataFrame:
    """Per survey person: household members 0-5, 6-14, 60+, disabled, size and female head."""
    h = household_composition_frame(persons(spark, source))
    return h.select("llavehog", "n_ren", "n_0a5", "n_6a14", "n_60mas", "n_disc", "size", "female_head")


def schooling_years(niv, gra) -> "F.Column":
    base = literal_map(SCHOOLING_BASE_YEARS)[niv]
    grade = F.coalesce(gra.try_cast("int"), F.lit(0))
    return F.when(niv.isin("00", "01"), F.lit(0)).otherwise(F.when(base.isNotNull(), F.least(base + grade, F.lit(SCHOOLING_CAP)))).cast("int")


def schooling_frame(df: DataFrame) -> DataFrame:
    e = F.col("edad")
    return df.select("*", schooling_years(F.col("niv"), F.col("gra")).alias("years"),
                     F.when(F.col("cond_aee") == "1", 1).otherwise(0).alias("employed"),
                     F.when(F.col("tloc") == "1", 1).otherwise(0).alias("urban"),
                     F.when(e.isNotNull(), F.when(e.between(15, 24), 1).otherwise(0)).alias("age_15_24"),
                     F.when(e.isNotNull(), F.when(e.between(50, 59), 1).otherwise(0)).alias("age_50_59"))


def schooling_features(spark: SparkSession, source: str) -> DataFrame:
    """Per person: years of schooling and the employment, urban and age-band dummies of the model."""
    s = schooling_frame(distinct_persons(persons(spark, source)))
    return s.select("llavehog", "n_ren", "years", F.col("employed").cast("int"), F.col("urban").cast("int"),
                    F.col("age_15_24").cast("int"), F.col("age_50_59").cast("int"))


def need_per_household(people: DataFrame) -> DataFrame:
    """Per state and household: members aged 0-5 or needing help (``k``), household weight ``w`` and weighted ``people``.

    Households without anyone in need have k 0 and no weight.
    """
    need = F.coalesce((F.col("edad") <= 5) | (F.col("p3_6_6") == "1"), F.lit(False))
    return people.groupBy("cve_ent", "llavehog").agg(F.count_if(need).alias("k"), F.max(F.when(need, F.col("fac_hog"))).alias("w"),
                                                     F.sum(F.when(need, F.col("fac_hog"))).alias("people"))


def households_in_need(spark: SparkSession, source: str) -> DataFrame:
    """Per state: weighted people in need, mean such people per household that has any, and households."""
    # All households are grouped, so a state where nobody is in need keeps its row.
    hh = need_per_household(distinct_persons(persons(spark, source)))
    g = hh.groupBy("cve_ent").agg(F.coalesce(F.sum("people"), F.lit(0.0)).alias("people_in_need"),
                                  F.try_divide(F.sum(F.col("w") * F.col("k")), F.sum("w")).alias("mean_per_household"))
    return g.select("cve_ent", "people_in_need", "mean_per_household",
                    F.try_divide(F.col("people_in_need"), F.col("mean_per_household")).alias("households"))


def curate_survey(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The time-use survey as a table of persons with labels instead of codes, one row per household member.

    It replaces the contents of ``target``, by default a folder under the shared root. Codes without a label stay as
    they are; missing hours and weights stay missing.
    """
    named = with_labels(distinct_persons(persons(spark, source)), {"sexo": SEX_NAMES, "cond_aee": ACTIVITY_STATUS})
    out = named.select("llavehog", "n_ren", "cve_ent", "sexo", "edad", age_band("edad").alias("grupo_edad"), F.col("cond_aee").alias("condicion"),
                       schooling_years(F.col("niv"), F.col("gra")).alias("anios_esc"), "fac_hog", "fac_per", *ACTIVITIES)
    return write_and_read(spark, out, target or state_path(spark, "curated_survey", source))


CARE_SEARCH = {"1": "Sí buscó", "2": "No buscó"}
CARE_PREFERENCE = {"1": "En su casa", "2": "En un centro público", "3": "En un centro privado",
                   "4": "En casa de un familiar o conocido", "5": "No contrataría"}


def carer_preferences(spark: SparkSession, source: str) -> DataFrame:
    """What women carers want: whether they looked for a service, which care they prefer, and paid care work.

    Every listed answer has a row, also when nobody gave it; unlisted codes are answers of their own. The
    first two topics are shares of the women who answered, the last one of all women.
    """
    women = read_table(spark, source, "carer_survey").filter(F.col("sexo") == "2")
    asked = {"Búsqueda de servicios": ("p6_42", CARE_SEARCH), "Preferencia de cuidado": ("p6_46", CARE_PREFERENCE)}
    willing = {"Trabajaría como cuidadora pagada": "p6_47", "Se capacitaría": "p6_48"}
    answers = [F.struct(F.lit(t).alias("tema"), F.coalesce(literal_map(names)[F.col(c)], F.col(c)).alias("categoria"),
                        F.col(c).isNotNull().alias("in_base"), F.col(c).isNotNull().alias("chosen"))
               for t, (c, names) in asked.items()]
    answers += [F.struct(F.lit("Disposición a cuidar").alias("tema"), F.lit(name).alias("categoria"), F.lit(True).alias("in_base"),
                         F.coalesce(F.col(c) == "1", F.lit(False)).alias("chosen")) for name, c in willing.items()]
    # One row without weight per listed answer keeps answers that nobody gave.
    listed = [(t, n) for t, (_, names) in asked.items() for n in names.values()] + [("Disposición a cuidar", n) for n in willing]
    empty = spark.createDataFrame(listed, "tema string, categoria string").select(
        "tema", "categoria", F.lit(False).alias("chosen"), F.lit(None).cast("double").alias("fac_cui"))
    given = women.select("fac_cui", F.inline(F.array(*answers))).filter("in_base")
    counts = given.select("tema", "categoria", "chosen", "fac_cui").unionByName(empty).groupBy("tema", "categoria").agg(
        F.coalesce(F.sum(F.when(F.col("chosen"), F.col("fac_cui"))), F.lit(0.0)).alias("women"),
        F.count_if("chosen").alias("n"), F.sum("fac_cui").alias("asked"))
    # In the last topic every woman is asked about every answer; in the others the answers add up.
    topic = Window.partitionBy("tema")
    base = F.when(F.col("tema") == "Disposición a cuidar", F.max("asked").over(topic)).otherwise(F.sum("women").over(topic))
    return counts.select("tema", "categoria", "women", to_decimal(F.try_divide(F.col("women") * 100.0, base), 5, 1).alias("pct"), "n")


def carer_condition_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Weighted distribution of carers' relationship to the person cared for, by sex, absent cells 0."""
    c = read_table(spark, source, "carer_survey").filter(F.col("fac_cui").isNotNull())
    d = weighted_distribution(c.select("sexo", F.col("p5_6").alias("category"), "fac_cui"), "category", "fac_cui", "sexo")
    return d.select("sexo", "category", "total", to_decimal("pct", 5, 1).alias("pct"))


def carer_reasons_not_seeking(spark: SparkSession, source: str) -> DataFrame:
    """Among women carers who did not seek outside care, the weighted share ticking each reason."""
    options = [f"p6_45_{i:02d}" for i in range(1, 11)]
    c = read_table(spark, source, "carer_survey").filter(
        (F.col("sexo") == "2") & (F.col("p6_42") == "2") & F.col("fac_cui").isNotNull())
    r = multi_response(c, options, "fac_cui")
    return r.select("option", to_decimal("pct", 5, 1).alias("pct"), "base_weight")


# Reference SQL for DuckDB: time-use indicators by scope, sex and activity.
TIME_USE_INDICATORS_SQL = """
WITH p AS (SELECT * FROM survey_persons WHERE fac_per IS NOT NULL AND sexo IN ('1','2')),
s AS (SELECT 'nacional' AS scope, * FROM p UNION ALL SELECT 'ciudad' AS scope, * FROM p WHERE cve_ent = '09'),
l AS (
  SELECT scope, sexo, fac_per, a.activity, a.h FROM s,
  LATERAL (VALUES ('activ_merc', activ_merc), ('trab_no_rem_hog', trab_no_rem_hog),
                  ('trab_no_rem_cuid_hog', trab_no_rem_cuid_hog), ('cuid_0a14', cuid_0a14),
                  ('cuid_60ymas', cuid_60ymas)) AS a(activity, h)
)
SELECT scope, CASE sexo WHEN '1' THEN 'hombres' ELSE 'mujeres' END AS sex, activity,
  round(100.0 * coalesce(sum(fac_per) FILTER (WHERE h > 0), 0) / sum(fac_per), 1) AS pct_participa,
  round(sum(fac_per * h) FILTER (WHERE h > 0) / sum(fac_per) FILTER (WHERE h > 0), 1) AS mean_hours,
  count(*) FILTER (WHERE h > 0) AS n,
  count(*) FILTER (WHERE h > 0) < 100 AS low_precision
FROM l GROUP BY scope, sexo, activity
"""

# Reference SQL for DuckDB: weighted participation and means per state, sex and activity.
WEIGHTED_PARTICIPATION_SQL = """
WITH l AS (
  SELECT cve_ent, sexo, fac_per, a.activity, a.h FROM survey_persons,
  LATERAL (VALUES ('activ_merc', activ_merc), ('trab_no_rem_hog', trab_no_rem_hog),
                  ('trab_no_rem_cuid_hog', trab_no_rem_cuid_hog), ('cuid_0a14', cuid_0a14),
                  ('cuid_60ymas', cuid_60ymas)) AS a(activity, h)
  WHERE fac_per > 0
)
SELECT cve_ent, sexo, activity,
  100.0 * coalesce(sum(fac_per) FILTER (WHERE h > 0), 0) / sum(fac_per) AS pct,
  sum(fac_per * h) / sum(fac_per) FILTER (WHERE h IS NOT NULL) AS mean_all,
  sum(fac_per * h) FILTER (WHERE h > 0) / sum(fac_per) FILTER (WHERE h > 0) AS mean_participants
FROM l GROUP BY cve_ent, sexo, activity
"""

# Reference SQL for DuckDB: weighted median of participants' care hours per state and sex.
WEIGHTED_MEDIAN_SQL = """
WITH p AS (SELECT cve_ent, sexo, trab_no_rem_cuid_hog AS x, fac_per AS w FROM survey_persons
           WHERE trab_no_rem_cuid_hog > 0 AND fac_per > 0),
v AS (SELECT cve_ent, sexo, x, sum(w) AS w FROM p GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY cve_ent, sexo ORDER BY x) AS cum,
             sum(w) OVER (PARTITION BY cve_ent, sexo) AS tot FROM v)
SELECT c.cve_ent, c.sexo, min(x) FILTER (WHERE cum >= tot / 2.0) AS median_hours,
       (SELECT count(*) FROM p WHERE p.cve_ent = c.cve_ent AND p.sexo = c.sexo) AS n
FROM c GROUP BY c.cve_ent, c.sexo
"""

# Reference SQL for DuckDB: household composition per distinct person.
HOUSEHOLD_COMPOSITION_SQL = """
WITH p AS (SELECT DISTINCT ON (llavehog, n_ren) * FROM survey_persons),
h AS (SELECT llavehog, count(*) FILTER (WHERE edad BETWEEN 0 AND 5) AS n_0a5,
             count(*) FILTER (WHERE edad BETWEEN 6 AND 14) AS n_6a14, count(*) FILTER (WHERE edad >= 60) AS n_60mas,
             count(*) FILTER (WHERE p3_6_6 = '1') AS n_disc, count(*) AS size,
             CASE WHEN bool_or(paren = '1' AND sexo = '2') THEN 1 ELSE 0 END AS female_head
      FROM p GROUP BY llavehog)
SELECT p.llavehog, p.n_ren, h.n_0a5, h.n_6a14, h.n_60mas, h.n_disc, h.size, h.female_head
FROM p JOIN h USING (llavehog)
"""

# Reference SQL for DuckDB: years of schooling and model dummies per distinct person.
SCHOOLING_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT ON (llavehog, n_ren) * FROM survey_persons),
b AS (SELECT *, CASE WHEN niv IN ('00','01','02') THEN 0 WHEN niv = '03' THEN 6 WHEN niv IN ('04','05','06') THEN 9
                     WHEN niv IN ('07','08') THEN 12 WHEN niv IN ('09','10') THEN 16 WHEN niv = '11' THEN 18 END AS base
      FROM p)
SELECT llavehog, n_ren,
  CASE WHEN niv IN ('00','01') THEN 0 WHEN base IS NOT NULL THEN least(base + coalesce(TRY_CAST(gra AS INTEGER), 0), 22) END AS years,
  CASE WHEN cond_aee = '1' THEN 1 ELSE 0 END AS employed, CASE WHEN tloc = '1' THEN 1 ELSE 0 END AS urban,
  CASE WHEN edad IS NULL THEN NULL WHEN edad BETWEEN 15 AND 24 THEN 1 ELSE 0 END AS age_15_24,
  CASE WHEN edad IS NULL THEN NULL WHEN edad BETWEEN 50 AND 59 THEN 1 ELSE 0 END AS age_50_59
FROM b
"""

# Reference SQL for DuckDB: weighted shares of reasons for not seeking outside care among women carers.
CARER_REASONS_SQL = """
WITH b AS (SELECT * FROM carer_survey WHERE sexo = '2' AND p6_42 = '2' AND fac_cui IS NOT NULL),
l AS (SELECT o.option, CASE o.option WHEN 'p6_45_01' THEN p6_45_01 WHEN 'p6_45_02' THEN p6_45_02
        WHEN 'p6_45_03' THEN p6_45_03 WHEN 'p6_45_04' THEN p6_45_04 WHEN 'p6_45_05' THEN p6_45_05
        WHEN 'p6_45_06' THEN p6_45_06 WHEN 'p6_45_07' THEN p6_45_07 WHEN 'p6_45_08' THEN p6_45_08
        WHEN 'p6_45_09' THEN p6_45_09 ELSE p6_45_10 END AS v, fac_cui
      FROM b, (SELECT 'p6_45_' || lpad(CAST(i AS VARCHAR), 2, '0') AS option FROM range(1, 11) t(i)) o)
SELECT option, round(100.0 * coalesce(sum(fac_cui) FILTER (WHERE v = '1'), 0) / sum(fac_cui), 1) AS pct,
       sum(fac_cui) AS base_weight
FROM l GROUP BY option
"""

# Reference SQL for DuckDB: weighted distribution of carers' relationship by sex, absent cells 0.
CARER_CONDITION_SQL = """
WITH b AS (SELECT sexo, p5_6 AS category, fac_cui FROM carer_survey WHERE fac_cui IS NOT NULL AND p5_6 IS NOT NULL),
grid AS (SELECT s.sexo, c.category FROM (SELECT DISTINCT sexo FROM b) s, (SELECT DISTINCT category FROM b) c),
cells AS (SELECT g.sexo, g.category, coalesce(sum(b.fac_cui), 0) AS total
          FROM grid g LEFT JOIN b ON g.sexo = b.sexo AND g.category = b.category GROUP BY ALL)
SELECT sexo, category, total, round(100.0 * total / sum(total) OVER (PARTITION BY sexo), 1) AS pct FROM cells
"""

# Reference SQL for DuckDB: people in need, mean such people per household that has any, and households.
HOUSEHOLDS_IN_NEED_SQL = """
WITH p AS (SELECT DISTINCT ON (llavehog, n_ren) * FROM survey_persons),
n AS (SELECT * FROM p WHERE edad <= 5 OR p3_6_6 = '1'),
h AS (SELECT s.cve_ent, llavehog, count(llavehog) AS k, max(fac_hog) AS w, sum(fac_hog) AS people
      FROM (SELECT DISTINCT cve_ent FROM p) s LEFT JOIN n USING (cve_ent) GROUP BY ALL)
SELECT cve_ent, coalesce(sum(people), 0) AS people_in_need, sum(w * k) / sum(w) AS mean_per_household,
       sum(people) / (sum(w * k) / sum(w)) AS households
FROM h GROUP BY cve_ent
"""

# Reference SQL for DuckDB: city women against men per activity.
WOMEN_MEN_GAP_SQL = """
WITH p AS (SELECT * FROM survey_persons WHERE cve_ent = '09' AND fac_per IS NOT NULL AND sexo IN ('1', '2')),
l AS (SELECT sexo, fac_per, a.activity, a.h FROM p,
      LATERAL (VALUES ('activ_merc', activ_merc), ('trab_no_rem_hog', trab_no_rem_hog),
                      ('trab_no_rem_cuid_hog', trab_no_rem_cuid_hog), ('cuid_0a14', cuid_0a14),
                      ('cuid_60ymas', cuid_60ymas)) AS a(activity, h)),
g AS (SELECT activity, sexo, 100.0 * coalesce(sum(fac_per) FILTER (WHERE h > 0), 0) / sum(fac_per) AS pct,
             sum(fac_per * h) FILTER (WHERE h > 0) / sum(fac_per) FILTER (WHERE h > 0) AS mp,
             sum(fac_per * h) / sum(fac_per) FILTER (WHERE h IS NOT NULL) AS ma, count(*) FILTER (WHERE h > 0) AS n
      FROM l GROUP BY ALL),
w AS (SELECT * FROM g WHERE sexo = '2'), m AS (SELECT * FROM g WHERE sexo = '1'),
a AS (SELECT DISTINCT activity FROM l)
SELECT a.activity, round(w.pct, 1) AS pct_women, round(w.mp, 1) AS hours_women, round(m.mp, 1) AS hours_men,
  round(round(w.mp, 1) / NULLIF(round(m.mp, 1), 0), 2) AS ratio, round(w.ma / NULLIF(m.ma, 0), 2) AS per_capita_ratio,
  coalesce(w.n, 0) AS n_women
FROM a LEFT JOIN w USING (activity) LEFT JOIN m USING (activity)
"""

# Reference SQL for DuckDB: weekly time budget of city women and men aged 15+.
DOUBLE_WORKDAY_SQL = """
WITH p AS (SELECT CASE WHEN sexo = '2' THEN 'mujeres' ELSE 'hombres' END AS grupo, * FROM survey_persons
           WHERE cve_ent = '09' AND fac_per IS NOT NULL AND edad >= 15 AND sexo IN ('1', '2')),
g AS (SELECT grupo, sum(fac_per * activ_merc) / sum(fac_per) FILTER (WHERE activ_merc IS NOT NULL) AS market,
             sum(fac_per * trab_no_rem_hog) / sum(fac_per) FILTER (WHERE trab_no_rem_hog IS NOT NULL) AS domestic,
             sum(fac_per * trab_no_rem_cuid_hog) / sum(fac_per) FILTER (WHERE trab_no_rem_cuid_hog IS NOT NULL) AS care,
             count(*) AS n FROM p GROUP BY grupo)
SELECT grupo, round(market, 1) AS market, round(domestic, 1) AS domestic, round(care, 1) AS care,
  round(market + domestic + care, 1) AS total, n,
  round((SELECT domestic + care FROM g WHERE grupo = 'mujeres') - (SELECT domestic + care FROM g WHERE grupo = 'hombres'), 1) AS unpaid_gap
FROM g
"""

# Reference SQL for DuckDB: women's care hours and participation by group.
CARE_HOURS_BY_GROUP_SQL = """
WITH p AS (SELECT * FROM survey_persons WHERE sexo = '2' AND fac_per IS NOT NULL),
d AS (
  SELECT 'edad' AS dimension, CASE WHEN edad > 11 AND edad <= 17 THEN '12-17' WHEN edad > 17 AND edad <= 29 THEN '18-29'
    WHEN edad > 29 AND edad <= 44 THEN '30-44' WHEN edad > 44 AND edad <= 59 THEN '45-59' WHEN edad > 59 AND edad <= 120 THEN '60+' END AS grupo,
    fac_per, trab_no_rem_cuid_hog AS y FROM p
  UNION ALL SELECT 'tloc', tloc, fac_per, trab_no_rem_cuid_hog FROM p
  UNION ALL SELECT 'cond_aee', cond_aee, fac_per, trab_no_rem_cuid_hog FROM p
  UNION ALL SELECT 'niv', niv, fac_per, trab_no_rem_cuid_hog FROM p)
SELECT dimension, grupo, round(sum(fac_per * y) FILTER (WHERE y > 0) / sum(fac_per) FILTER (WHERE y > 0), 1) AS mean_hours,
  round(100.0 * coalesce(sum(fac_per) FILTER (WHERE y > 0), 0) / sum(fac_per), 1) AS pct, count(*) AS n, count(*) >= 60 AS reliable
FROM d WHERE grupo IS NOT NULL GROUP BY ALL
"""

# Reference SQL for DuckDB: highest and lowest care-hours groups with enough sample per dimension.
RELIABLE_EXTREMES_SQL = """
WITH p AS (SELECT * FROM survey_persons WHERE sexo = '2' AND fac_per IS NOT NULL),
d AS (
  SELECT 'edad' AS dimension, CASE WHEN edad > 11 AND edad <= 17 THEN '12-17' WHEN edad > 17 AND edad <= 29 THEN '18-29'
    WHEN edad > 29 AND edad <= 44 THEN '30-44' WHEN edad > 44 AND edad <= 59 THEN '45-59' WHEN edad > 59 AND edad <= 120 THEN '60+' END AS grupo,
    fac_per, trab_no_rem_cuid_hog AS y FROM p
  UNION ALL SELECT 'tloc', tloc, fac_per, trab_no_rem_cuid_hog FROM p
  UNION ALL SELECT 'cond_aee', cond_aee, fac_per, trab_no_rem_cuid_hog FROM p
  UNION ALL SELECT 'niv', niv, fac_per, trab_no_rem_cuid_hog FROM p),
g AS (SELECT dimension, grupo, sum(fac_per * y) FILTER (WHERE y > 0) / sum(fac_per) FILTER (WHERE y > 0) AS m, count(*) AS n
      FROM d WHERE grupo IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM g WHERE n >= 100 AND m IS NOT NULL),
b AS (SELECT dimension, arg_min(grupo, (-m, grupo)) AS high_group, max(m) AS high_mean,
             arg_min(grupo, (m, grupo)) AS low_group, min(m) AS low_mean FROM c GROUP BY 1)
SELECT b.dimension, high_group, high_mean, low_group, low_mean, high_mean / NULLIF(low_mean, 0) AS ratio,
  coalesce((SELECT list_sort(list(g.grupo)) FROM g WHERE g.dimension = b.dimension AND NOT (g.n >= 100 AND g.m IS NOT NULL)
            AND g.m >= b.high_mean), []) AS noted
FROM b
"""

# Reference SQL for DuckDB: survey persons with labels, age band and years of schooling.
CURATE_SURVEY_SQL = f"""
WITH y AS ({SCHOOLING_FEATURES_SQL})
SELECT p.llavehog, p.n_ren, cve_ent, CASE sexo WHEN '1' THEN 'Hombres' WHEN '2' THEN 'Mujeres' ELSE sexo END AS sexo, edad,
  CASE WHEN edad > 11 AND edad <= 17 THEN '12-17' WHEN edad > 17 AND edad <= 29 THEN '18-29' WHEN edad > 29 AND edad <= 44 THEN '30-44'
       WHEN edad > 44 AND edad <= 59 THEN '45-59' WHEN edad > 59 AND edad <= 120 THEN '60+' END AS grupo_edad,
  CASE cond_aee WHEN '1' THEN 'Ocupada' WHEN '2' THEN 'Desocupada' WHEN '3' THEN 'Jubilada o pensionada' WHEN '4' THEN 'Estudiante'
    WHEN '5' THEN 'Dedicada al hogar o al cuidado' WHEN '6' THEN 'Otra situación' ELSE cond_aee END AS condicion,
  y.years AS anios_esc, fac_hog, fac_per, activ_merc, trab_no_rem_hog, trab_no_rem_cuid_hog, cuid_0a14, cuid_60ymas
FROM (SELECT DISTINCT ON (llavehog, n_ren) * FROM survey_persons) p JOIN y ON y.llavehog = p.llavehog AND y.n_ren = p.n_ren
"""
