"""Helpers shared by the text operators: stored intermediates and Arrow batches in bounded pieces."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    This cuts lineage: an executor lost later costs a re-read, not a recomputation. The files stay until
    the shared folder is cleared, since the returned frame reads them lazily.
    """
    path = f"{shared_root(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batch: pa.Array, budget: int = 4 << 20) -> Iterator[list]:
    """The values of a binary or string batch as lists of about ``budget`` bytes (at least one value each).

    Nulls come out as empty values, so that callers treat a missing text as one without words.
    """
    empty = b"" if pa.types.is_binary(batch.type) or pa.types.is_large_binary(batch.type) else ""
    out, size = [], 0
    for value in batch:
        text = value.as_py()
        out.append(empty if text is None else text)
        size += len(out[-1])
        if size >= budget:
            yield out
            out, size = [], 0
    if out:
        yield out


def learning_row(doc_id: str = "doc_id"):
    """True for the four fifths of documents that models may learn from; the rest is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0
