"""Upserts into a keyed table kept as committed versions.

Each merge reads the latest committed version, unions the incoming batch, keeps the newest row per key
and writes the result as the next version folder. Readers only look at versions whose write finished
(``_SUCCESS``), so a stop mid-merge leaves the previous version intact, and writing a new folder never
overwrites the table being read. Keeping the newest row per key makes a replayed batch a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.tables import is_committed, list_dirs

PREFIX = "v"


def versions(spark: SparkSession, target: str) -> list[int]:
    out = []
    for d in list_dirs(spark, target):
        if d.startswith(PREFIX) and d[len(PREFIX):].isdigit() and is_committed(spark, f"{target}/{d}"):
            out.append(int(d[len(PREFIX):]))
    return sorted(out)


def current(spark: SparkSession, target: str) -> DataFrame | None:
    v = versions(spark, target)
    return spark.read.parquet(f"{target}/{PREFIX}{v[-1]:06d}") if v else None


def upsert(spark: SparkSession, target: str, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``batch`` into the latest version with ``reduce`` (one row per key) and commit a new version."""
    base = current(spark, target)
    merged = reduce(batch if base is None else base.unionByName(batch))
    v = versions(spark, target)
    nxt = (v[-1] + 1) if v else 1
    path = f"{target}/{PREFIX}{nxt:06d}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_partitions(spark: SparkSession, target: str, batch: DataFrame, keys: list[str], part_col: str) -> None:
    """Replace ``keys`` rows of ``batch`` in the partitions of ``target`` that the batch touches.

    Each partition folder (``<target>/<part_col>=<value>``) keeps committed versions; only touched
    partitions get a new version, so the cost of a merge follows the batch, not the whole table.
    Applying the same batch twice gives the same rows.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The touched partitions are a handful of values (months of the batch), not data.
        touched = [r[0] for r in rows.select(part_col).distinct().collect()]
        for value in touched:
            pdir = f"{target}/{part_col}={value}"
            new = rows.filter(F.col(part_col).eqNullSafe(F.lit(value))).drop(part_col)
            old = current(spark, pdir)
            merged = new if old is None else old.join(new.select(*keys), keys, "left_anti").unionByName(new)
            v = versions(spark, pdir)
            merged.write.mode("overwrite").parquet(f"{pdir}/{PREFIX}{(v[-1] + 1) if v else 1:06d}")
    finally:
        rows.unpersist()


def read_partitions(spark: SparkSession, target: str, part_col: str, schema) -> DataFrame:
    """The latest committed version of every partition of ``target``, read as one scan."""
    paths = []
    for d in list_dirs(spark, target):
        if d.startswith(f"{part_col}="):
            v = versions(spark, f"{target}/{d}")
            if v:
                paths.append(f"{target}/{d}/{PREFIX}{v[-1]:06d}")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
