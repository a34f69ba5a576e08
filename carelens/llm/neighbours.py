"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Vectors are cut into two halves, each with its own codebook; the pair of codes is a vector's cell. A query
visits cells in order of the summed inner products of its halves with the two centroids, kept in a heap,
until enough vectors have been reached. Those are compared with the query exactly. Vectors are stored by
their first code; a query goes once to every first code it visits, with the second codes as bits of a number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.frames import stored
from carelens.sources.tables import read_table

# Vectors that the codebooks are fitted on at most (all vectors are indexed).
SAMPLE = 20_000
# Codes of each half; second codes must fit the bits of a 64-bit number.
CODES = 64
# A query visits cells until they hold this many vectors, and at least this share of all. The share suits
# vectors without clusters, where close pairs are hard to tell from others; clustered ones need far less.
REACH = 2_000
REACH_SHARE = 0.5
# Vectors of one first code that a task compares at once; more are split into blocks.
BLOCK = 5_000


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm; never more than there are distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:codes]]
    for _ in range(rounds):
        near = nearest_code(points, centres)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)


class MultiIndex:
    """Two codebooks and the number of vectors in every cell."""

    def __init__(self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray | None = None, reach: int = REACH):
        self.left, self.right, self.sizes, self.reach = left, right, sizes, reach

    def codes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return nearest_code(vectors[:, :half], self.left), nearest_code(vectors[:, half:], self.right)

    def visit(self, query: np.ndarray) -> dict[int, int]:
        """The non-empty cells a query visits: second codes, as bits, under each first code."""
        half = self.left.shape[1]
        a, b = self.left @ query[:half], self.right @ query[half:]
        first, second = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        a, b = (-a[first]).tolist(), (-b[second]).tolist()
        heap, seen, cells, reached = [(a[0] + b[0], 0, 0)], {(0, 0)}, {}, 0
        while heap and reached < self.reach:
            _, i, j = heapq.heappop(heap)
            code, other = int(first[i]), int(second[j])
            size = int(self.sizes[code, other])
            if size:
                cells[code] = cells.get(code, 0) | 1 << other
                reached += size
            for k, m in ((i + 1, j), (i, j + 1)):
                if k < len(a) and m < len(b) and (k, m) not in seen:
                    seen.add((k, m))
                    heapq.heappush(heap, (a[k] + b[m], k, m))
        return cells


def _matrix(batch: pa.Array) -> np.ndarray:
    return np.asarray(batch.flatten(), dtype=np.float64).reshape(len(batch), -1)


def _code_column(index: MultiIndex, vector: str) -> Column:
    @F.arrow_udf("first int, second int")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first, second = index.codes(_matrix(batch)) if len(batch) else ([], [])
            yield pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32())], ["first", "second"])

    return codes(F.col(vector))


def _visit_column(spark: SparkSession, index: MultiIndex, vector: str) -> Column:
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<struct<first:int,seconds:long>>")
    def visit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("seconds", pa.int64())]))
        for batch in batches:
            visits = [shared.value.visit(q) for q in _matrix(batch)] if len(batch) else []
            # The highest bit is the sign of a 64-bit number.
            yield pa.array([[{"first": c, "seconds": m - (m >> 63 << 64)} for c, m in v.items()] for v in visits], kind)

    return visit(F.col(vector))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, seconds: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of each query's ``k`` best vectors of a block, its own row left out.

    Only vectors whose second code is among the query's ``seconds`` count.
    """
    rough = queries @ vectors.T
    unseen = (seconds[:, None] >> np.arange(CODES)[None, :] & 1 == 0)[:, codes]
    rough[unseen | (query_ids[:, None] == ids[None, :])] = -np.inf
    if rough.shape[1] > k:
        least = np.partition(rough, -k, axis=1)[:, -k] - 1e-9
        q, v = np.nonzero((rough >= least[:, None]) & np.isfinite(rough))
    else:
        q, v = np.nonzero(np.isfinite(rough))
    # Each pair is summed in the same order, so that equal vectors get equal scores and ties go by id.
    score = (queries[q] * vectors[v]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return query_ids[q[keep]], ids[v[keep]], score[keep]


def _compare(batches: Iterator[pd.DataFrame], k: int, at_once: int = 500) -> Iterator[pd.DataFrame]:
    """Compare the vectors of each (first code, block) with its queries; vectors come before queries."""
    key, held = None, []
    for batch in batches:
        groups = batch[["first", "block", "query"]].to_numpy()
        cuts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)])
        for a, b in zip(cuts, [*cuts[1:], len(batch)]):
            first, block, query = groups[a]
            part = batch.iloc[a:b]
            own, bits = part["vec_id"].to_numpy(), part["seconds"].to_numpy()
            matrix = np.stack(part["embedding"].to_numpy()).astype(np.float64)
            if (first, block) != key:
                key, held = (first, block), []
            if not query:
                held.append((matrix, own, bits))
                continue
            if len(held) > 1:
                held = [tuple(map(np.concatenate, zip(*held)))]
            for i in range(0, len(own) if held else 0, at_once):
                q, v, score = best_of_block(matrix[i:i + at_once], own[i:i + at_once], bits[i:i + at_once], *held[0], k)
                yield pd.DataFrame({"query_id": q, "vec_id": v, "score": score})


def sound_vectors(table: DataFrame) -> DataFrame:
    """Rows whose vector takes part: an id, the table's most frequent length, finite components, not all zero."""
    size = table.where("embedding is not null and size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count()
    usual = size.orderBy(F.desc("count"), "n").first()
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & (F.size(value) == (usual.n if usual else -1)) & finite
                        & F.exists(value, lambda x: x != 0)).select("vec_id", "embedding"))


def build_index(vectors: DataFrame, reach: int = REACH, reach_share: float = REACH_SHARE) -> tuple[MultiIndex, DataFrame]:
    """Fit the codebooks on a bounded sample and give every vector its codes ``first`` and ``second``."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    points = np.array([r.embedding for r in rows], dtype=np.float64)
    half = max(1, points.shape[1] // 2)
    index = MultiIndex(fit_codebook(points[:, :half], CODES), fit_codebook(points[:, half:], CODES))
    placed = stored(vectors.withColumn("code", _code_column(index, "embedding")).select(
        "vec_id", "embedding", "code.first", "code.second"), "vectors")
    index.sizes = np.zeros((len(index.left), len(index.right)), dtype=np.int64)
    for row in placed.groupBy("first", "second").count().collect():
        index.sizes[row.first, row.second] = row["count"]
    index.reach = int(max(reach, reach_share * index.sizes.sum()))
    return index, placed


def nearest(table: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of every row where ``queries`` holds: ``query_id, rank, vec_id, score``.

    Nearness is the largest inner product in double precision; ties go to the smaller id; a query's own row
    is left out; with fewer vectors all are returned. Null, zero and non-finite vectors, and vectors of
    another length than most, take no part. Rows repeated with the same id count once. Other columns are not
    read. A code with very many vectors is split into blocks, and its queries go to each of them.
    """
    spark = table.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    vectors = stored(sound_vectors(table).dropDuplicates(["vec_id"]), "vectors")
    if vectors.isEmpty():
        return spark.createDataFrame([], schema)
    index, placed = build_index(vectors)
    # One entry per first code, so the lookup stays small at any number of vectors.
    blocks = F.element_at(F.array(*[F.lit(int(max(1, -(-n // BLOCK)))) for n in index.sizes.sum(axis=1)]), F.col("first") + 1)
    entries = placed.select("first", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"), F.lit(0).alias("query"),
                            "vec_id", "embedding", F.col("second").cast("long").alias("seconds"))
    asked = (placed.where(queries).select("vec_id", "embedding", F.explode(_visit_column(spark, index, "embedding")).alias("to"))
             .select("vec_id", "embedding", "to.first", "to.seconds")
             .select("first", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(1).alias("query"),
                     "vec_id", "embedding", "seconds"))
    found = (entries.unionByName(asked).repartition("first", "block").sortWithinPartitions("first", "block", "query")
             .mapInPandas(lambda batches: _compare(batches, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, searched among all vectors."""
    return nearest(read_table(spark, source, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
