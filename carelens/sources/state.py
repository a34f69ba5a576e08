"""Incremental state kept as one committed folder per edition.

Each edition's result is written to ``<state>/edicion=<value>`` with an overwrite, and a Spark write
leaves a ``_SUCCESS`` marker only once it has fully committed. On a rerun, editions whose folder is
committed are skipped and any half-written folder is rewritten, so a stop at any point never counts an
edition twice or leaves it half counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from carelens.sources.tables import is_committed, list_dirs

PARTITION = "edicion"


def saved_editions(spark: SparkSession, state: str) -> list[str]:
    """Editions already committed in the state folder."""
    out = []
    for d in list_dirs(spark, state):
        if d.startswith(f"{PARTITION}=") and is_committed(spark, f"{state}/{d}"):
            out.append(d.split("=", 1)[1])
    return out


def append_missing_editions(spark: SparkSession, state: str, editions: Iterable[str],
                            compute: Callable[[list[str]], DataFrame], schema: StructType,
                            on_saved: Callable[[str], None] | None = None) -> DataFrame:
    """Compute every edition not yet committed, commit them one edition per write, then read the state.

    ``compute(editions)`` returns the rows of those editions with the columns of ``schema`` (``edicion``
    included). It is evaluated once and kept while its editions are written one by one; ``on_saved`` is
    called after each edition is committed.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    done = set(saved_editions(spark, state))
    missing = sorted(set(editions) - done)
    if missing:
        rows = compute(missing).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for ed in missing:
                rows.filter(F.col(PARTITION) == ed).drop(PARTITION) \
                    .write.mode("overwrite").parquet(f"{state}/{PARTITION}={ed}")
                if on_saved:
                    on_saved(ed)
        finally:
            rows.unpersist()
    return read_state(spark, state, schema)


def read_state(spark: SparkSession, state: str, schema: StructType) -> DataFrame:
    """The committed editions as one DataFrame (``edicion`` as text, never inferred)."""
    full = StructType([f for f in schema.fields if f.name != PARTITION] + [StructField(PARTITION, StringType())])
    eds = saved_editions(spark, state)
    if not eds:
        return spark.createDataFrame([], full).select(*schema.fieldNames())
    paths = [f"{state}/{PARTITION}={e}" for e in eds]
    return spark.read.schema(full).option("basePath", state).parquet(*paths).select(*schema.fieldNames())
