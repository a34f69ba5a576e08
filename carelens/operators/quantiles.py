"""Exact, linearly interpolated quantiles per group with memory bounded independently of group size.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which fails for a group
holding a large share of the data. Here:

1. a Greenwald-Khanna sketch (``percentile_approx``, rank error 1/accuracy) per group gives, for each
   wanted rank, a bracket of values (the sketch's ranks plus and minus two errors);
2. values are pre-aggregated to (value, count) pairs and only the pairs inside a bracket and the nearest
   one on either side are gathered, with the count of values below. Rounding to whole ranks moves an edge
   by one at most, so the wanted values are always among them, in groups of any size. A bracket holds
   about 4/accuracy of the group's rows;
3. the order statistics at floor and ceiling of (n - 1) q are read off the gathered pairs and
   interpolated, which is exactly what ``percentile`` returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_at(pairs: str, below: str, rank_sql: str) -> str:
    """SQL: the value whose 0-based rank is ``rank_sql`` given sorted (x, c) pairs after ``below`` values."""
    return (f"aggregate({pairs}, named_struct('cum', CAST({below} AS BIGINT), 'v', CAST(NULL AS DOUBLE)), "
            f"(s, e) -> named_struct('cum', s.cum + e.c, 'v', CASE WHEN s.v IS NULL AND s.cum + e.c > {rank_sql} "
            f"THEN CAST(e.x AS DOUBLE) ELSE s.v END)).v")


def exact_quantiles(df: DataFrame, x: str, by: list[str], qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` and one column ``q<i>`` per wanted quantile (linear interpolation, as ``percentile``)."""
    eps = 2.0 / accuracy
    v = df.filter(F.col(x).isNotNull()).select(*by, F.col(x).cast("double").alias("_x"))
    edges = []
    for q in qs:
        edges += [max(0.0, q - eps), min(1.0, q + eps)]
    sketch = v.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx("_x", F.array(*[F.lit(e) for e in edges]), accuracy).alias("_edges"))
    pairs = v.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"))
    # Without groups the sketch is one row.
    j = pairs.join(sketch if by else F.broadcast(sketch), by or F.lit(True))
    aggs = [F.first("n").alias("n")]
    pair = F.struct(F.col("_x").alias("x"), F.col("_c").alias("c"))
    for i in range(len(qs)):
        lo, hi = F.col("_edges")[2 * i], F.col("_edges")[2 * i + 1]
        aggs.append(F.sum(F.when(F.col("_x") < lo, F.col("_c")).otherwise(0)).alias(f"_under{i}"))
        aggs.append(F.max(F.when(F.col("_x") < lo, pair)).alias(f"_before{i}"))
        aggs.append(F.min(F.when(F.col("_x") > hi, pair)).alias(f"_after{i}"))
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("_x").between(lo, hi), pair))).alias(f"_mid{i}"))
    g = j.groupBy(*by).agg(*aggs)
    for i in range(len(qs)):
        g = g.withColumn(f"_in{i}", F.array_compact(F.concat(F.array(f"_before{i}"), f"_mid{i}", F.array(f"_after{i}"))))
        g = g.withColumn(f"_below{i}", F.col(f"_under{i}") - F.coalesce(F.col(f"_before{i}.c"), F.lit(0)))
    out = []
    for i, q in enumerate(qs):
        pos = f"(n - 1) * {float(q)!r}"
        k0, k1 = f"CAST(floor({pos}) AS BIGINT)", f"CAST(ceil({pos}) AS BIGINT)"
        v0 = _value_at(f"_in{i}", f"_below{i}", k0)
        v1 = _value_at(f"_in{i}", f"_below{i}", k1)
        out.append(F.expr(f"({v0}) + ({pos} - floor({pos})) * (({v1}) - ({v0}))").alias(f"q{i}"))
    return g.select(*by, F.col("n").cast("bigint"), *out)


def overall_quantile(df: DataFrame, x: str, q: float, name: str) -> DataFrame:
    """One row with the interpolated quantile of ``x`` over all rows; no row if there is no value."""
    return exact_quantiles(df, x, [], [q]).where("n > 0").select(F.col("q0").alias(name))


def group_medians(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Per group: the interpolated median of every column, under the column's name, from one pass over the rows."""
    long = df.select(*by, F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_value")) for c in cols])))
    medians = exact_quantiles(long, "_value", [*by, "_col"], [0.5])
    return medians.groupBy(*by).agg(*[F.max(F.when(F.col("_col") == c, F.col("q0"))).alias(c) for c in cols])
