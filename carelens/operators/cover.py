"""Greedy cover: choose sites one after another, always the one that serves most of what is not served yet.

The choices are made many at a time. A site that is better than every other site sharing an unserved target
with it will be chosen before them whatever happens elsewhere, so all such sites are chosen in one round. The
result is that of choosing one by one, in as many rounds as such comparisons depend on each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def greedy_cover(pairs: DataFrame) -> DataFrame:
    """The chosen sites in order: ``position, site, targets, weight, running``.

    ``pairs`` has one row ``site, target, weight`` for every target that a site can serve; a target has the same positive
    weight in all its rows. Ties go to the least site. ``targets`` and ``weight`` count only what no earlier site
    serves; ``running`` is the weight served up to the site. Without pairs there are no rows.
    """
    left = pairs.checkpoint()
    rounds = []
    while not left.isEmpty():
        worth = left.groupBy("site").agg(F.sum("weight").alias("total"), F.count("*").alias("targets"))
        # The best site of every target; a site is chosen when it is the best of all its targets.
        best = left.join(worth, "site").groupBy("target").agg(
            F.min(F.struct((-F.col("total")).alias("order"), "site", "targets")).alias("best"))
        chosen = best.groupBy("best.site", "best.targets").agg(F.count("*").alias("won"), F.min("best.order").alias("order")).where(
            "won = targets").select("site", "targets", (-F.col("order")).alias("weight")).checkpoint()
        rounds.append(chosen)
        served = left.join(chosen.select("site"), "site", "left_semi").select("target").distinct()
        left = left.join(served, "target", "left_anti").checkpoint()
    if not rounds:
        return left.select(F.lit(0).alias("position"), "site", F.lit(0).cast("long").alias("targets"), "weight", F.col("weight").alias("running"))
    chosen = rounds[0]
    for more in rounds[1:]:
        chosen = chosen.unionByName(more)
    return _numbered(chosen)


def _numbered(chosen: DataFrame) -> DataFrame:
    """Position and running weight by falling weight, then site: within sorted ranges, plus what the ranges before hold."""
    ranged = chosen.repartitionByRange(F.desc("weight"), F.asc("site")).withColumn("part", F.spark_partition_id()).checkpoint()
    # One row per partition, so this window is small at any size.
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("part").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"), F.coalesce(F.sum("w").over(before), F.lit(0)).alias("w"))
    within = Window.partitionBy("part").orderBy(F.desc("weight"), "site")
    return ranged.join(F.broadcast(offsets), "part").select(
        (F.col("n") + F.row_number().over(within)).cast("int").alias("position"), "site", "targets", "weight",
        (F.col("w") + F.sum("weight").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("running"))
