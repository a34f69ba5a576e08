"""Supply history jobs: support establishments per directory edition, half-year series and forecasts.

Directory editions are irregular (roughly two a year, some half-years never published). Counts are laid
on a regular half-year calendar, gaps filled with the previous value, then forecast and backtested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelens.functions.codes import SUPPORT_CODES
from carelens.functions.expr import half_year, half_year_index, half_year_label
from carelens.operators.timeseries import (backtest_fitted, baseline_forecasts, empirical_intervals, fill_regular,
                                           fitted_forecasts, rolling_backtest)
from carelens.plans.directory import latest_per_id, read_directory
from carelens.session import shared_root, state_path
from carelens.sources.state import append_missing_editions
from carelens.sources.tables import list_files, read_editions, write_and_read

# Support establishment type by code prefix, and every (type, sector) cell of the history.
SUPPORT_TYPE_BY_PREFIX = {"62441": "Guardería", "62331": "Residencia / asilo", "62412": "Centro de día"}
SECTORS = ("Privado", "Público")


def support_rows(directory: DataFrame) -> DataFrame:
    """Support-code rows, one per (edition, id), with type and sector."""
    from carelens.functions.expr import literal_map

    code = F.trim("codigo_act")
    d = directory.select("id", "edicion", "nom_estab", "capturado_en", code.alias("codigo_act")) \
        .filter(F.col("codigo_act").isin(list(SUPPORT_CODES)))
    d = latest_per_id(d)
    return d.withColumn("type", literal_map(SUPPORT_TYPE_BY_PREFIX)[F.substring("codigo_act", 1, 5)]) \
        .withColumn("sector", F.when(F.substring("codigo_act", 6, 1) == "2", F.lit("Público")).otherwise(F.lit("Privado")))


def history_frame(directory: DataFrame, editions: DataFrame) -> DataFrame:
    """Counts per (edition, type, sector) over all six cells (0 when absent) plus a 'Total' row.

    ``editions`` lists the editions to report (those present in the directory)."""
    s = support_rows(directory)
    cells = s.groupBy("edicion", "type", "sector").agg(F.count(F.lit(1)).alias("establishments"))
    grid_cells = F.array(*[F.struct(F.lit(t).alias("type"), F.lit(sct).alias("sector"))
                           for t in SUPPORT_TYPE_BY_PREFIX.values() for sct in SECTORS])
    grid = editions.select("edicion", F.inline(grid_cells))
    full = grid.join(cells, ["edicion", "type", "sector"], "left") \
        .withColumn("establishments", F.coalesce("establishments", F.lit(0)).cast("bigint"))
    total = full.groupBy("edicion").agg(F.sum("establishments").cast("bigint").alias("establishments")) \
        .withColumn("type", F.lit("Total")).withColumn("sector", F.lit("Total"))
    out = full.unionByName(total)
    return out.select(F.regexp_replace("edicion", "_", "-").alias("edicion"), half_year("edicion").alias("periodo"),
                      "type", "sector", "establishments")


HISTORY_SCHEMA = StructType([StructField("edicion", StringType()), StructField("periodo", StringType()),
                             StructField("type", StringType()), StructField("sector", StringType()),
                             StructField("establishments", LongType())])


def supply_history(spark: SparkSession, source: str) -> DataFrame:
    """The whole history in one job (no saved state)."""
    d = read_directory(spark, source)
    return history_frame(d, d.select("edicion").distinct())


def build_supply_history(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Supply history kept incrementally: only editions missing from the saved history are counted,
    one committed folder per edition, so a rerun after a stop resumes without double counting."""
    state = state or state_path(spark, "supply_history", source)
    d = read_directory(spark, source)
    editions = [r[0] for r in d.select("edicion").distinct().collect()]

    def missing(eds: list[str]) -> DataFrame:
        de = d.filter(F.col("edicion").isin(eds))
        return history_frame(de, de.select("edicion").distinct()).withColumn("edicion", F.regexp_replace("edicion", "-", "_"))

    saved = append_missing_editions(spark, state, editions, missing, HISTORY_SCHEMA)
    return saved.select(F.regexp_replace("edicion", "_", "-").alias("edicion"), "periodo", "type", "sector",
                        "establishments")


def half_year_series(history: DataFrame) -> DataFrame:
    """One value per (type, sector, half-year): the later edition wins; regular calendar, gaps carried."""
    per = history.groupBy("type", "sector", "periodo").agg(F.max_by("establishments", "edicion").alias("y"))
    per = per.withColumn("t", half_year_index("periodo"))
    return fill_regular(per.drop("periodo"), ["type", "sector"], "t", "y") \
        .withColumn("periodo", half_year_label("t"))


def supply_series_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Half-year support counts per type and sector (and Total), filled, with the first-to-last change."""
    s = half_year_series(supply_history(spark, source))
    w = Window.partitionBy("type", "sector").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first, last = F.first("y").over(w), F.last("y").over(w)
    change = F.when(first != 0, (last / first - 1) * 100.0)
    return s.select("type", "sector", "periodo", F.col("y").cast("bigint").alias("establishments"), "filled",
                    change.cast("double").alias("change_pct"))


def total_series(spark: SparkSession, source: str) -> DataFrame:
    s = half_year_series(supply_history(spark, source))
    # The series key comes from the data (not a literal), so joins on it stay equi-joins after optimisation.
    return s.filter(F.col("type") == "Total").select(F.col("type").alias("serie"), "t", "y")


def supply_forecasts(spark: SparkSession, source: str, h: int = 3) -> DataFrame:
    """Naive and drift forecasts of the support total h half-years ahead, with empirical naive intervals."""
    s = total_series(spark, source)
    f = baseline_forecasts(s, ["serie"], "t", "y", h)
    iv = empirical_intervals(s, ["serie"], "t", "y", h).withColumn("method", F.lit("naive"))
    j = f.join(iv, ["serie", "horizon", "method"], "left")
    return j.select("method", F.col("horizon").cast("int"), half_year_label("t").alias("periodo"),
                    F.round("forecast", 3).alias("forecast"), F.round("q0", 3).alias("lo80"), F.round("q1", 3).alias("hi80"),
                    F.round("q2", 3).alias("lo95"), F.round("q3", 3).alias("hi95"))


def forecast_supply(spark: SparkSession, source: str, h: int = 3, chosen: str = "naive",
                    target: str | None = None) -> DataFrame:
    """The support forecasts, written to ``target`` with the method in use marked as ``chosen``."""
    table = supply_forecasts(spark, source, h).withColumn("chosen", F.col("method") == chosen)
    return write_and_read(spark, table, target or state_path(spark, "supply_forecast", source)).drop("chosen")


def backtest_forecasts(spark: SparkSession, source: str, horizons: tuple[int, ...] = (1, 3), min_train: int = 12) -> DataFrame:
    """Rolling-origin MAPE, RMSE and MAE of naive and drift forecasts of the support total."""
    b = rolling_backtest(total_series(spark, source), ["serie"], "t", "y", horizons, min_train)
    return b.select("method", F.col("horizon").cast("int"), "n_eval", "mape", "rmse", "mae")


# Forecast methods from the simplest on; the fitted ones with the name of their fit.
FITTED = {"smoothing": "ses", "damped_holt": "holt", "arima011": "arima011"}
METHODS = ("naive", "drift", *FITTED)


def choose_method(errors: DataFrame, margin: float = 0.1) -> DataFrame:
    """``errors`` with ``chosen``: per horizon the simplest method within ``margin`` points of the lowest MAPE."""
    w = Window.partitionBy("horizon")
    place = F.array_position(F.array(*[F.lit(m) for m in METHODS]), F.col("method"))
    near = errors.withColumn("_place", F.when(F.col("mape") <= F.min("mape").over(w) + margin, place))
    return near.withColumn("chosen", F.coalesce(F.col("_place") == F.min("_place").over(w), F.lit(False))).drop("_place")


def compare_forecast_methods(spark: SparkSession, source: str, horizons: tuple[int, ...] = (1, 3), min_train: int = 12,
                             target: str | None = None) -> DataFrame:
    """Backtest of all five forecast methods on the support total, with the one to use per horizon.

    The table is written to ``target`` (by default a folder under the shared root) and read back.
    """
    shared_root(spark)
    s = total_series(spark, source).checkpoint()
    fitted = backtest_fitted(s, ["serie"], "t", "y", tuple(FITTED.values()), horizons, min_train) \
        .replace({v: k for k, v in FITTED.items()}, subset=["method"])
    errors = rolling_backtest(s, ["serie"], "t", "y", horizons, min_train).unionByName(fitted)
    table = choose_method(errors).select("method", F.col("horizon").cast("int"), "n_eval", "mape", "rmse", "mae", "chosen")
    return write_and_read(spark, table, target or state_path(spark, "forecast_validation", source))


def _fitted(spark: SparkSession, source: str, method: str, h: int = 3) -> DataFrame:
    s = half_year_series(supply_history(spark, source)).select("type", "sector", "t", "y")
    f = fitted_forecasts(s, ["type", "sector"], "t", "y", method, h)
    return f.select("type", "sector", "horizon", half_year_label("t").alias("periodo"), "forecast", "param")


def forecast_smoothing(spark: SparkSession, source: str, h: int = 3) -> DataFrame:
    """Simple exponential smoothing forecasts of each supply series (alpha and level by least squares)."""
    return _fitted(spark, source, "ses", h).select("type", "sector", "horizon", "forecast")


def forecast_damped_holt(spark: SparkSession, source: str, h: int = 3) -> DataFrame:
    """Additive damped-trend forecasts of each supply series."""
    return _fitted(spark, source, "holt", h)


def forecast_arima011(spark: SparkSession, source: str, h: int = 3) -> DataFrame:
    """ARIMA(0,1,1) forecasts without drift of each supply series (flat across horizons)."""
    return _fitted(spark, source, "arima011", h)


def append_new_editions(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Distinct establishments per support code for every edition, counted only for editions missing
    from the saved result; each edition is committed before the next one starts."""
    state = state or state_path(spark, "support_counts", source)
    d = read_directory(spark, source)
    editions = [r[0] for r in d.select("edicion").distinct().collect()]
    schema = StructType([StructField("edicion", StringType()), StructField("codigo_act", StringType()),
                         StructField("n", LongType())])

    def missing(eds: list[str]) -> DataFrame:
        e = d.filter(F.col("edicion").isin(eds)).select("edicion", "id", F.trim("codigo_act").alias("codigo_act"))
        return e.filter(F.col("codigo_act").isin(list(SUPPORT_CODES))).groupBy("edicion", "codigo_act") \
            .agg(F.countDistinct("id").alias("n"))

    return append_missing_editions(spark, state, editions, missing, schema)


def edition_file_counts(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Records per edition and support code in the CSV files below ``folder``, as editions are delivered.

    Headers may differ between editions; see ``read_editions``. Every record counts, repeated ones included.
    """
    records = read_editions(spark, list_files(spark, folder, ".csv"), "codigo_act", "codigo_act", encoding)
    return records.where(F.col("codigo_act").isin(*SUPPORT_CODES)).groupBy("edicion", "codigo_act").agg(F.count("*").alias("records"))


# Reference SQL for DuckDB: support establishments per edition, type and sector with a Total row.
SUPPLY_HISTORY_SQL = """
WITH s AS (SELECT * FROM (SELECT edicion, id, trim(codigo_act) AS c, row_number() OVER (PARTITION BY id, edicion
             ORDER BY capturado_en DESC, nom_estab DESC NULLS LAST, trim(codigo_act) DESC) AS rn
           FROM establishments WHERE trim(codigo_act) IN ('624411','624412','623311','623312','624121','624122')) WHERE rn = 1),
t AS (SELECT edicion, CASE substr(c, 1, 5) WHEN '62441' THEN 'Guardería' WHEN '62331' THEN 'Residencia / asilo' ELSE 'Centro de día' END AS type,
             CASE WHEN substr(c, 6, 1) = '2' THEN 'Público' ELSE 'Privado' END AS sector FROM s),
cells AS (SELECT * FROM (VALUES ('Guardería'), ('Residencia / asilo'), ('Centro de día')) a(type),
                        (VALUES ('Privado'), ('Público')) b(sector)),
g AS (SELECT ed.edicion, cells.type, cells.sector, count(t.type) AS n
      FROM (SELECT DISTINCT edicion FROM establishments) ed CROSS JOIN cells
      LEFT JOIN t ON t.edicion = ed.edicion AND t.type = cells.type AND t.sector = cells.sector GROUP BY ALL),
a AS (SELECT * FROM g UNION ALL SELECT edicion, 'Total', 'Total', sum(n) FROM g GROUP BY edicion)
SELECT replace(edicion, '_', '-') AS edicion,
  substr(edicion, 1, 4) || CASE WHEN CAST(substr(edicion, 6, 2) AS INTEGER) <= 6 THEN '-S1' ELSE '-S2' END AS periodo,
  type, sector, n AS establishments
FROM a
"""

# Reference SQL for DuckDB: half-year series per type and sector, gaps carried forward, change first to last.
_SERIES_SQL = f"""
WITH h AS ({SUPPLY_HISTORY_SQL}),
p AS (SELECT type, sector, periodo, arg_max(establishments, edicion) AS y,
             CAST(substr(periodo, 1, 4) AS INTEGER) * 2 + CAST(substr(periodo, 7, 1) AS INTEGER) - 1 AS t
      FROM h GROUP BY ALL),
span AS (SELECT type, sector, min(t) AS lo, max(t) AS hi FROM p GROUP BY ALL),
grid AS (SELECT type, sector, unnest(generate_series(lo, hi)) AS t FROM span),
f AS (SELECT g.type, g.sector, g.t, p.y IS NULL AS filled,
             last_value(p.y IGNORE NULLS) OVER (PARTITION BY g.type, g.sector ORDER BY g.t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
      FROM grid g LEFT JOIN p USING (type, sector, t))
"""

SUPPLY_SERIES_SQL = _SERIES_SQL + """
SELECT type, sector, CAST(floor(t / 2) AS INTEGER) || '-S' || CAST(t % 2 + 1 AS INTEGER) AS periodo, y AS establishments, filled,
  CASE WHEN first_value(y) OVER w <> 0 THEN (last_value(y) OVER w / first_value(y) OVER w - 1) * 100.0 END AS change_pct
FROM f
WINDOW w AS (PARTITION BY type, sector ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

# Reference SQL for DuckDB: naive and drift forecasts of the total with empirical naive intervals.
FORECAST_SUPPLY_SQL = _SERIES_SQL + """,
s AS (SELECT t, y, row_number() OVER (ORDER BY t) AS i, count(*) OVER () AS n FROM f WHERE type = 'Total'),
last AS (SELECT max_by(y, t) AS yn, min_by(y, t) AS y1, max(t) AS tn, count(*) AS n FROM s),
hz AS (SELECT unnest([1, 2, 3]) AS h),
d AS (SELECT hz.h, s.y - lag(s.y, hz.h) OVER (PARTITION BY hz.h ORDER BY s.t) AS diff FROM s, hz),
q AS (SELECT h, count(diff) AS nd, quantile_cont(diff, 0.1) AS q10, quantile_cont(diff, 0.9) AS q90,
             quantile_cont(diff, 0.025) AS q025, quantile_cont(diff, 0.975) AS q975 FROM d GROUP BY h)
SELECT 'naive' AS method, hz.h AS horizon,
  CAST(floor((tn + hz.h) / 2) AS INTEGER) || '-S' || CAST((tn + hz.h) % 2 + 1 AS INTEGER) AS periodo,
  round(CAST(yn AS DOUBLE), 3) AS forecast,
  CASE WHEN nd >= 2 THEN round(yn + q10, 3) END AS lo80, CASE WHEN nd >= 2 THEN round(yn + q90, 3) END AS hi80,
  CASE WHEN nd >= 2 THEN round(yn + q025, 3) END AS lo95, CASE WHEN nd >= 2 THEN round(yn + q975, 3) END AS hi95
FROM last, hz LEFT JOIN q ON q.h = hz.h
UNION ALL
SELECT 'drift', hz.h, CAST(floor((tn + hz.h) / 2) AS INTEGER) || '-S' || CAST((tn + hz.h) % 2 + 1 AS INTEGER),
  round(yn + hz.h * (yn - y1) / NULLIF(n - 1, 0), 3), NULL, NULL, NULL, NULL
FROM last, hz
"""

# Reference SQL for DuckDB: rolling-origin errors of naive and drift forecasts of the total.
BACKTEST_SQL = _SERIES_SQL + """,
s AS (SELECT t, CAST(y AS DOUBLE) AS y, row_number() OVER (ORDER BY t) AS i, first_value(y) OVER (ORDER BY t) AS y1
      FROM f WHERE type = 'Total'),
hz AS (SELECT unnest([1, 3]) AS h),
o AS (SELECT hz.h, s.i, s.y, s.y1, lead(s.y, hz.h) OVER (PARTITION BY hz.h ORDER BY s.i) AS act FROM s, hz),
e AS (SELECT 'naive' AS method, h, act, act - y AS err FROM o WHERE i >= 12 AND act IS NOT NULL
      UNION ALL SELECT 'drift', h, act, act - (y + h * (y - y1) / (i - 1)) FROM o WHERE i >= 12 AND act IS NOT NULL)
SELECT method, h AS horizon, CAST(count(*) AS INTEGER) AS n_eval, avg(abs(err) * 100.0 / abs(act)) FILTER (WHERE act <> 0) AS mape,
  sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae
FROM e GROUP BY ALL
"""

# Reference SQL for DuckDB: distinct establishments per edition and support code.
SUPPORT_COUNTS_SQL = """
SELECT edicion, trim(codigo_act) AS codigo_act, count(DISTINCT id) AS n FROM establishments
WHERE trim(codigo_act) IN ('624411','624412','623311','623312','624121','624122') GROUP BY ALL
"""
