"""Connected components of very large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.frames import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Every node ``u`` of the edges with the smallest node among itself and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``edges`` has two columns of one orderable type; direction, repeats and self-loops do not matter and
    rows holding a null are no edges. Returns ``node, component`` for nodes with at least one edge.
    Each round first hangs the larger neighbours of a node, then the node's smaller ones, on the smallest
    node around it, until only stars are left. A hub never meets all its neighbours in one task: minima
    are combined before the shuffle, and the join back can be split.
    """
    a, b = edges.columns
    start = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    current = stored(start.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
                     .distinct(), "components")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_smallest_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = large.join(_smallest_neighbour(large), "u")
        current = stored(small.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct(), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
