"""Weighted survey estimates as single-pass aggregates.

Each estimate is a ratio of weighted sums, so partial sums are combined map-side and only one small
row per group crosses the shuffle. Several activity columns are summed in the same aggregate and
unpivoted afterwards, which reads the microdata once instead of once per activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def activity_sums(activities: list[str], w: str) -> list[Column]:
    """Weighted sums per activity: all weight, weight of participants (x > 0), weighted hours of
    participants, participants, weighted hours and weight where x is not NULL."""
    wc = F.col(w)
    out = [F.sum(wc).alias("_sw"), F.count(F.lit(1)).alias("_rows")]
    for a in activities:
        x = F.col(a)
        out += [F.sum(F.when(x > 0, wc)).alias(f"{a}__swp"), F.sum(F.when(x > 0, wc * x)).alias(f"{a}__swxp"),
                F.count_if(x > 0).alias(f"{a}__np"), F.sum(F.when(x.isNotNull(), wc * x)).alias(f"{a}__swx"),
                F.sum(F.when(x.isNotNull(), wc)).alias(f"{a}__swnn")]
    return out


def rollup_sums(df: DataFrame, activities: list[str], by: list[str]) -> DataFrame:
    """Re-aggregate :func:`activity_sums` rows to coarser groups (sums of sums)."""
    cols = ["_sw", "_rows"] + [f"{a}__{s}" for a in activities for s in ("swp", "swxp", "np", "swx", "swnn")]
    return df.groupBy(*by).agg(*[F.sum(c).alias(c) for c in cols])


def activity_rates(sums: DataFrame, activities: list[str], by: list[str]) -> DataFrame:
    """Long ``(by, activity)`` rows with participation, participant mean, population mean and n."""
    rows = F.array(*[F.struct(
        F.lit(a).alias("activity"),
        F.try_divide(F.coalesce(F.col(f"{a}__swp"), F.lit(0.0)) * 100.0, F.col("_sw")).alias("pct"),
        F.try_divide(F.col(f"{a}__swxp"), F.col(f"{a}__swp")).alias("mean_participants"),
        F.try_divide(F.col(f"{a}__swx"), F.col(f"{a}__swnn")).alias("mean_all"),
        F.col(f"{a}__np").alias("n")) for a in activities])
    return sums.select(*by, "_rows", F.inline(rows))


def weighted_median(df: DataFrame, x: str, w: str, by: list[str]) -> DataFrame:
    """Per group: the smallest non-null x whose cumulative weight reaches half the group's weight.

    Weights are first summed per distinct value, so the window sorts distinct values only.
    """
    v = df.filter(F.col(x).isNotNull() & F.col(w).isNotNull()).groupBy(*by, x).agg(
        F.sum(w).alias("_w"), F.count(F.lit(1)).alias("_n"))
    win = Window.partitionBy(*by).orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy(*by)
    c = v.withColumn("_cum", F.sum("_w").over(win)).withColumn("_tot", F.sum("_w").over(tot)) \
        .withColumn("_cnt", F.sum("_n").over(tot))
    return c.groupBy(*by).agg(F.min(F.when(F.col("_cum") >= F.col("_tot") / 2.0, F.col(x))).alias("median"),
                              F.first("_cnt").alias("n"))


def weighted_distribution(df: DataFrame, category: str, w: str, by: str) -> DataFrame:
    """Per (by, category): expanded total and % of the group's non-null-category weight, absent cells 0.

    The category universe is the union over groups; both sides are small code lists, so the grid is
    built from two collected-set arrays rather than a join.
    """
    base = df.filter(F.col(w).isNotNull() & F.col(category).isNotNull())
    cells = base.groupBy(by, category).agg(F.sum(w).alias("total"))
    grid = cells.agg(F.collect_set(by).alias("_b"), F.collect_set(category).alias("_c")) \
        .select(F.explode("_b").alias(by), "_c").select(by, F.explode("_c").alias(category))
    j = grid.join(cells, [by, category], "left").withColumn("total", F.coalesce("total", F.lit(0.0)))
    share = F.col("total") * 100.0 / F.sum("total").over(Window.partitionBy(by))
    return j.select(by, category, "total", share.alias("pct"))


def multi_response(df: DataFrame, options: list[str], w: str, ticked: str = "1") -> DataFrame:
    """Weighted % of the base ticking each option (NULL answers stay in the base); need not total 100."""
    aggs = [F.sum(w).alias("_base")] + [F.sum(F.when(F.col(o) == ticked, F.col(w))).alias(o) for o in options]
    g = df.agg(*aggs)
    stack = ", ".join(f"'{o}', `{o}`" for o in options)
    return g.select("_base", F.expr(f"stack({len(options)}, {stack})").alias("option", "_t")).select(
        "option", F.try_divide(F.coalesce("_t", F.lit(0.0)) * 100.0, F.col("_base")).alias("pct"),
        F.col("_base").alias("base_weight"))
