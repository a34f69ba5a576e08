"""Descriptive statistics as aggregates: variance decomposition, quantile spreads, column profiles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.quantiles import group_medians
from carelens.operators.scalars import with_global


def eta_squared(df: DataFrame, y: str, group: str) -> DataFrame:
    """Share of the variance of ``y`` explained by ``group``: between / total sum of squares.

    Per-group count, mean and population variance come from one aggregate; the law of total variance
    combines them (within = sum n_g var_g, between = sum n_g (mean_g - mean)^2), so only one small row per
    group crosses the shuffle.
    """
    v = df.filter(F.col(y).isNotNull())
    g = v.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("m"), F.var_pop(y).alias("v"))
    tot = g.agg(F.sum("n").alias("_total_n"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("_total_mean"),
                F.count(F.lit(1)).alias("groups"))
    j = with_global(g, tot)
    s = j.agg(F.first("_total_n").alias("zones"), F.first("groups").alias("districts"),
              F.sum(F.col("n") * F.pow(F.col("m") - F.col("_total_mean"), 2)).alias("between"),
              F.sum(F.col("n") * F.col("v")).alias("within_ss"))
    total = F.col("between") + F.col("within_ss")
    eta = F.when(total != 0, F.col("between") / total)
    return s.select(F.col("zones").cast("bigint"), F.col("districts").cast("bigint"), eta.alias("eta2"),
                    (1 - eta).alias("within"))


def quantile_spread(df: DataFrame, x: str, by: str, total_label: str = "total",
                    qs: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Per group and overall: n, interpolated quantiles and the ratio of the last to the first (NULL when
    the first is 0)."""
    v = df.filter(F.col(x).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.percentile(x, F.array(*[F.lit(q) for q in qs])).alias("_q")]
    g = v.groupBy(by).agg(*aggs).unionByName(v.agg(*aggs).withColumn(by, F.lit(total_label)))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return g.select(by, F.col("n").cast("bigint"), *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                    F.when(F.col("_q")[0] != 0, F.col("_q")[len(qs) - 1] / F.col("_q")[0]).alias("ratio"))


def approx_quantiles(df: DataFrame, x: str, by: str, qs: tuple[float, ...] = (0.25, 0.5, 0.75),
                     rank_error: float = 0.01) -> DataFrame:
    """Per group: Greenwald-Khanna quantile sketches (``percentile_approx``) whose rank error is at most
    ``rank_error`` of n, with the exact n. Memory per group is bounded by the sketch, not the data."""
    accuracy = int(max(1, round(1.0 / rank_error)) * 10)
    v = df.filter(F.col(x).isNotNull())
    g = v.groupBy(by).agg(F.percentile_approx(x, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"),
                          F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return g.select(by, F.inline(pairs), F.col("n").cast("bigint"))


def profile_columns(df: DataFrame, cols: list[str], against: str) -> DataFrame:
    """One row per column: rows, nulls, mean, sample deviation, extremes, quartiles and Pearson correlation
    with ``against`` (over rows where both are present), from a single aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
                 F.corr(c, against).alias(f"{c}__corr")]
    g = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                              F.col(f"{c}__min").cast("double").alias("min"), F.col(f"{c}__q")[0].alias("q1"),
                              F.col(f"{c}__q")[1].alias("median"), F.col(f"{c}__q")[2].alias("q3"),
                              F.col(f"{c}__max").cast("double").alias("max"), F.col(f"{c}__corr").alias("corr_burden"))
                     for c in cols])
    out = g.select(F.col("_rows").cast("bigint").alias("rows"), F.inline(rows))
    return out.select("column_name", "rows", "nulls", "mean", "stddev", "min", "q1", "median", "q3", "max", "corr_burden")


def impute_group_median(df: DataFrame, cols: list[str], group: str, flag: str = "imputed", overall: bool = False) -> DataFrame:
    """Fill NULLs with the group's interpolated median and flag rows that had any gap.

    A group without any value keeps its NULLs, or takes the median of all rows if ``overall`` is set. Medians
    are joined back on the group key.
    """
    gap = reduce(or_, [F.col(c).isNull() for c in cols])
    fill = lambda medians: medians.withColumnsRenamed({c: f"_m_{c}" for c in cols})
    put = lambda rows: rows.withColumns({c: F.coalesce(F.col(c), F.col(f"_m_{c}")) for c in cols}).drop(*[f"_m_{c}" for c in cols])
    filled = put(df.withColumn(flag, gap).join(fill(group_medians(df, cols, [group])), group, "left"))
    if not overall:
        return filled
    whole = group_medians(df.withColumn("_all", F.lit(1)), cols, ["_all"]).drop("_all")
    return put(with_global(filled, fill(whole)))
