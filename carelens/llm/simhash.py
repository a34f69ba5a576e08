"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Two documents are linked when their 64-bit fingerprints differ in few bits. Every bit position i gets a
label m(i) in {1, ..., 2^(r+1)-1}; table v keeps the bits whose label has odd overlap with v. The labels
of up to r differing bits span at most r of r+1 dimensions, so some table v ignores all of them: every
pair within radius r meets in at least one of the 2^(r+1)-1 tables, without exception.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.frames import pieces, stored
from carelens.sources.tables import read_table

# Members of a bucket that one comparison task takes at most per side; larger buckets are compared in blocks.
BLOCK = 4000


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """The bit masks of all tables for one radius, as unsigned integers."""
    labels = [i % (2 ** (radius + 1) - 1) + 1 for i in range(bits)]
    return [sum(1 << i for i, m in enumerate(labels) if (m & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def text_fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles (0 when it has no word)."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, 42) for g in grams], dtype="<u8")
    total = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        piece = hashes[part:part + (1 << 16)]
        total += np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.uint32)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle: int = 3):
    """A column with the fingerprint of a text column, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [text_fingerprint(t, shingle) for piece in pieces(batch) for t in piece]
            yield pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprint(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join up all fingerprints of two blocks as far as pairs within the radius do.

    ``left`` and ``right`` are the same array for pairs inside one block. At most one link per fingerprint
    comes out, however many pairs are close.
    """
    inner = left is right
    label = np.arange(len(left) + (0 if inner else len(right)))
    there = label if inner else label[len(left):]
    for i, value in enumerate(left):
        near = np.flatnonzero(np.bitwise_count(right ^ value) <= radius)
        mine = label[i]
        near = near[there[near] != mine]
        while len(near):
            j = near[0]
            yield int(value), int(right[j])
            label[label == there[j]] = mine
            near = near[there[near] != mine]


def _link_buckets(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket of rows sorted by bucket; a bucket may span batches."""
    held = None
    for batch in _with_end(batches):
        rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows is None or rows.empty:
            continue
        keys = rows[["table", "bucket", "first", "second"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        last = len(rows) if batch is None else starts[-1]
        fingerprints, side = rows["fingerprint"].to_numpy().view(np.uint64), rows["side"].to_numpy()
        links = []
        for a, b in zip(starts, [*starts[1:], len(rows)]):
            if a >= last:
                break
            if keys[a][2] == keys[a][3]:
                block = fingerprints[a:b]
                links.extend(_forest(block, block, radius))
            else:
                own = side[a:b] == keys[a][2]
                links.extend(_forest(fingerprints[a:b][own], fingerprints[a:b][~own], radius))
        held = rows.iloc[last:]
        if links:
            pair = np.array(links, dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"a": pair[:, 0], "b": pair[:, 1]})


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def link_fingerprints(fingerprints: DataFrame, radius: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect whatever pairs within ``radius`` connect.

    ``fingerprints`` has one column ``fingerprint`` without repeats. Buckets of one fingerprint are dropped
    before any comparison. A bucket with more than ``block`` members is split into blocks and every pair of
    blocks is a group of its own, so no task holds more than two blocks and no pair is skipped.
    """
    tables = [F.struct(F.lit(i).alias("table"),
                       F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bucket"))
              for i, m in enumerate(covering_masks(radius))]
    entries = fingerprints.select("fingerprint", F.explode(F.array(*tables)).alias("t")).select(
        "fingerprint", "t.table", "t.bucket")
    shared = (entries.groupBy("table", "bucket").count().where("count > 1")
              .select("table", "bucket", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    side = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    grouped = (entries.join(shared, ["table", "bucket"]).withColumn("side", side)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("table", "bucket", F.least("side", "other").alias("first"),
                       F.greatest("side", "other").alias("second"), "side", "fingerprint"))
    keys = ["table", "bucket", "first", "second"]
    return (grouped.repartition(*keys).sortWithinPartitions(*keys, "fingerprint")
            .mapInPandas(lambda batches: _link_buckets(batches, radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included. A null, empty or
    blank text has fingerprint zero and is linked like any other. Repeated rows stay repeated; a component
    whose ids are all null has a null ``component_id``. Other columns are not read. An empty table gives an
    empty result.
    """
    prints = stored(docs.select(F.col(id_column).alias("doc_id"),
                                fingerprint_column(text_column, shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprints")
    linked = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    member = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    roots = member.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = member.join(roots, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("doc_id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def keep_representatives(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, with all its columns.

    Of repeated rows with that id one stays. Rows without an id cannot be told apart from their copies by
    id; they are kept.
    """
    chosen = (near_duplicates(docs, shingle, radius).where("doc_id = component_id")
              .select(F.col("doc_id").alias("__kept")).distinct())
    named = docs.where("doc_id is not null").join(chosen, F.col("doc_id") == F.col("__kept"), "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of three-word shingles, up to three bits apart."""
    return near_duplicates(read_table(spark, source, "documents"), shingle=3, radius=3)
