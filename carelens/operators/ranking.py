"""Ranks, top-k concentration, extremes and context against the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_indicators(df: DataFrame, key: str, indicators: list[str]) -> DataFrame:
    """Wide indicator columns to ``(key, indicator, value double)`` rows."""
    return df.select(key, *[F.col(c).cast("double").alias(c) for c in indicators]).unpivot(
        key, indicators, "indicator", "value")


def rank_indicators(df: DataFrame, key: str, indicators: list[str], k: int = 2) -> DataFrame:
    """Descending competition rank of each key on each indicator.

    rank = 1 + number of keys with a strictly greater value; n = keys with a value; tied = the other keys
    with the same value, sorted; extreme = rank <= k or rank > n - k. NULL values get no rank.
    The windows are per indicator, so a partition holds one row per key of the (small) area table.
    """
    long = long_indicators(df, key, indicators)
    w = Window.partitionBy("indicator").orderBy(F.desc_nulls_last("value"))
    wn = Window.partitionBy("indicator")
    wt = Window.partitionBy("indicator", "value")
    r = long.withColumn("_rank", F.rank().over(w)).withColumn("n", F.count("value").over(wn).cast("int")) \
        .withColumn("_peers", F.collect_list(key).over(wt))
    has = F.col("value").isNotNull()
    rank = F.when(has, F.col("_rank")).cast("int")
    tied = F.when(has, F.array_sort(F.array_remove(F.col("_peers"), F.col(key)))) \
        .otherwise(F.array().cast("array<string>"))
    extreme = F.coalesce(has & ((F.col("_rank") <= k) | (F.col("_rank") > F.col("n") - k)), F.lit(False))
    return r.select(key, "indicator", "value", rank.alias("rank"), "n", tied.alias("tied"), extreme.alias("extreme"))


def median_context(df: DataFrame, key: str, indicators: list[str], counts: list[str]) -> DataFrame:
    """Each key's value against the median over keys with a value, and its share of the total for counts."""
    long = long_indicators(df, key, indicators + counts)
    stats = long.groupBy("indicator").agg(F.median("value").alias("city_median"), F.sum("value").alias("_sum"))
    j = long.join(stats, "indicator", "left")
    share = F.when(F.col("indicator").isin(counts) & (F.col("_sum") != 0), F.col("value") * 100.0 / F.col("_sum"))
    return j.select(key, "indicator", "value", "city_median", (F.col("value") - F.col("city_median")).alias("diff"),
                    share.alias("share_pct"))


def top_k_concentration(df: DataFrame, key: str, value: str, k: int = 3, applicable: str | None = None) -> DataFrame:
    """The ``k`` keys with the largest positive value (ties on the key), their cumulative share of the
    total, and how many keys are affected (value > 0), served (0 where ``applicable``) or not applicable."""
    w = Window.orderBy(F.desc(value), F.asc(key))
    appl = F.col(applicable) if applicable else F.lit(True)
    totals = df.agg(F.sum(value).alias("_total"),
                    F.count_if(F.col(value) > 0).cast("int").alias("affected"),
                    F.count_if((F.coalesce(F.col(value), F.lit(0)) == 0) & appl).cast("int").alias("served"),
                    F.count_if(~appl).cast("int").alias("not_applicable"))
    # Only positive rows compete and a limit of k is pushed into the sort (a top-k, not a full ordering).
    top = df.filter(F.col(value) > 0).orderBy(F.desc(value), F.asc(key)).limit(k)
    top = top.withColumn("position", F.row_number().over(w).cast("int")) \
        .withColumn("_run", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    from carelens.operators.scalars import with_global

    out = with_global(top, totals)
    return out.select("position", key, value, (F.col("_run") * 100.0 / F.col("_total")).alias("cum_share"),
                      "affected", "served", "not_applicable")


def reliable_extremes(df: DataFrame, by: str, group: str, value: str, n: str, min_n: int = 100) -> DataFrame:
    """Per ``by``: highest and lowest ``value`` among groups with ``n >= min_n`` (ties on the smallest
    group label), their ratio, and the sorted labels of small groups at or above the winner."""
    ok = (F.col(n) >= min_n) & F.col(value).isNotNull()
    comp = df.filter(ok)
    best = comp.groupBy(by).agg(
        F.min_by(group, F.struct(-F.col(value), F.col(group))).alias("high_group"),
        F.max(value).alias("high_mean"),
        F.min_by(group, F.struct(F.col(value), F.col(group))).alias("low_group"),
        F.min(value).alias("low_mean"))
    small = df.filter(~ok & F.col(value).isNotNull()).select(by, F.col(group).alias("_g"), F.col(value).alias("_v"))
    noted = best.select(by, "high_mean").join(small, by).filter(F.col("_v") >= F.col("high_mean")) \
        .groupBy(by).agg(F.array_sort(F.collect_list("_g")).alias("noted"))
    out = best.join(noted, by, "left")
    return out.select(by, "high_group", "high_mean", "low_group", "low_mean",
                      F.try_divide(F.col("high_mean"), F.when(F.col("low_mean") != 0, F.col("low_mean"))).alias("ratio"),
                      F.coalesce("noted", F.array().cast("array<string>")).alias("noted"))


def canonical_sort(df: DataFrame, leading: list[str] | None = None, category: str | None = None,
                   category_order: list[str] | None = None, value: str | None = None, key: str | None = None,
                   name: str | None = None) -> DataFrame:
    """Publication order: leading keys, then a category in its declared order (unknown values last), then
    an optional value descending, then the key; names compare without case or accents; NULLs last."""
    order = [F.asc_nulls_last(c) for c in (leading or [])]
    if category:
        pos = F.array_position(F.array(*[F.lit(c) for c in (category_order or [])]), F.col(category))
        order.append(F.when(pos > 0, pos).otherwise(F.lit(1 << 30)).asc())
    if value:
        order.append(F.desc_nulls_last(value))
    if name:
        order.append(F.collate(F.col(name), "UNICODE_CI_AI").asc_nulls_last())
    if key:
        order.append(F.asc_nulls_last(key))
    return df.orderBy(*order)
