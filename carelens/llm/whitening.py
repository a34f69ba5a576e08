"""Whiten embeddings: centre them, then project them on the leading principal components at unit variance.

Vectors are scaled to whole numbers, so that their count, sums and distances from the mean are exact. Rows of
the centred matrix are dealt into blocks of a Spark MLlib ``BlockMatrix``. Its product with its own transpose
is the scatter matrix, which is as small as the vectors are long; its eigenvectors, found locally, form the
whitening matrix, and a second block product projects all rows. Repeated vectors count once in the fit.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import stored
from carelens.sources.tables import read_table

# Vector entries are counted in steps of one part in SCALE.
SCALE = 256
COMPONENTS = 4
# Rows of a block: with 1,000 dimensions it takes 8 MB.
BLOCK_ROWS = 1024
# Variance below this share of the greatest is rounding error of the eigenvalues: the component has none.
NO_VARIANCE = 1e-12

_IN_PARTITION = (1 << 33) - 1
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the scaled vector of longs, of all rows that can take part, with a ``row`` number from 0.

    Vectors that are null, empty or hold null or non-finite entries take no part, nor do those whose length is
    not the most frequent one (of equally frequent ones, the greatest).
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", finite))
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    own = usable.where(F.size("v") == (length["length"] if length else 0))
    # The place of a row is stored with it, so that reading the table again never numbers rows anew.
    placed = stored(own.select("vec_id", F.transform("v", lambda c: F.floor(c * SCALE)).alias("x"),
                               F.spark_partition_id().alias("part"),
                               F.monotonically_increasing_id().bitwiseAND(F.lit(_IN_PARTITION)).alias("at")), "whitening")
    sizes = sorted(placed.groupBy("part").count().collect())
    before = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    offsets = rows.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, before)], "part int, start long")
    return placed.join(F.broadcast(offsets), "part").select("vec_id", "x", (F.col("start") + F.col("at")).alias("row"))


def _blocks(rows: DataFrame, centre: np.ndarray, height: int) -> BlockMatrix:
    """The matrix of ``height`` rows that has ``x`` less the centre in the given rows, and zeros in all others."""
    dealt = (rows.groupBy(F.floor(F.col("row") / BLOCK_ROWS).alias("block"))
             .agg(F.collect_list(F.struct((F.col("row") % BLOCK_ROWS).alias("at"), "x")).alias("own"))
             .select("block", "own.at", F.flatten("own.x").alias("x")))

    def block(row) -> tuple[tuple[int, int], DenseMatrix]:
        values = np.zeros((min(BLOCK_ROWS, height - row.block * BLOCK_ROWS), len(centre)))
        values[row.at] = np.array(row.x, dtype=float).reshape(-1, len(centre)) - centre
        return (row.block, 0), DenseMatrix(*values.shape, values.ravel(), isTransposed=True)

    matrix = BlockMatrix(dealt.rdd.map(block), BLOCK_ROWS, len(centre), height, len(centre))
    # A product reads its blocks more than once. Blocks of a lost executor are made again from the stored vectors.
    return matrix.persist(StorageLevel.MEMORY_AND_DISK)


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The matrix's transpose times itself, with the blocks spread over ``splits`` tasks before their products are summed."""
    across = matrix.transpose()
    # The Python method has no argument for the split, without which one task would get all blocks.
    product = across._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, across.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """For every usable vector of ``vec_id``, ``embedding`` and each leading component: the whitened coordinate.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` distinct vectors, ``deviation``
    (squared distance from the mean, times n squared; null beyond the range of a long), ``whitened``,
    ``explained`` (share of the whole variance) and ``identity_error`` (how far the covariance of the whitened
    distinct vectors is from the identity). Vectors shorter than ``components`` have one component per entry. A
    component without variance has null ``whitened``; if no vector varies, ``explained`` and
    ``identity_error`` are null too. Rows repeated with the same id are all returned; other columns are not
    read; without usable vectors the result is empty. See ``whole_vectors`` for the vectors that take no part.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows)
    # Every distinct vector stands in the row of its first copy. Copies are merged before they are shuffled.
    fit = stored(vectors.groupBy("x").agg(F.min("row").alias("row")), "whitening")
    sums = [int(s) for _, s in sorted(fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect())]
    if not sums:
        return spark.createDataFrame([], _RESULT)
    n, length, height = fit.count(), len(sums), vectors.count()
    centre = np.array([s / n for s in sums])
    splits = max(spark.sparkContext.defaultParallelism, height // (BLOCK_ROWS * 64) + 1)
    variance, axes = np.linalg.eigh(_scatter(_blocks(fit, centre, height), splits) / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    shown = min(components, length)
    kept = int((variance[:shown] > NO_VARIANCE * max(variance[0], 1.0)).sum())
    explained = [float(v / variance.sum()) if kept else None for v in variance[:shown]]
    measured = vectors.select("vec_id", "row", _deviation(n, sums).alias("deviation"))
    if kept:
        projected = stored(_projected(_blocks(vectors, centre, height), axes[:, :kept] / np.sqrt(variance[:kept])), "whitening")
        error = _identity_error(projected.join(fit, "row", "left_semi"), kept)
    else:
        projected, error = vectors.select("row", F.array().cast("array<double>").alias("z")), None
    shares = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(e).cast("double").alias("explained"))
                                 for i, e in enumerate(explained)]))
    return (measured.join(projected, "row").select("*", shares.alias("c"))
            .select("vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation",
                    F.get("z", F.col("c.component") - 1).alias("whitened"), "c.explained", F.lit(error).cast("double").alias("identity_error")))


def _deviation(n: int, sums: list[int]) -> Column:
    """The exact sum over all entries of (n x - sum) squared, or null where a long cannot hold it."""
    gaps = F.zip_with("x", F.lit([str(s) for s in sums]).try_cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n).cast("long")), s))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))


def _projected(matrix: BlockMatrix, whitening: np.ndarray) -> DataFrame:
    """``row`` and its whitened coordinates ``z``: the block matrix times the whitening matrix."""
    spark = SparkSession.active()
    local = DenseMatrix(*whitening.shape, whitening.ravel(order="F"))
    product = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), *whitening.shape))
    blocks = product.blocks.map(lambda block: (block[0][0], block[1].toArray().tolist()))
    return (spark.createDataFrame(blocks, "block long, rows array<array<double>>")
            .select("block", F.posexplode("rows").alias("at", "z")).select((F.col("block") * BLOCK_ROWS + F.col("at")).alias("row"), "z"))


def _identity_error(projected: DataFrame, kept: int) -> float:
    """The largest absolute entry of the projected rows' covariance minus the identity."""
    pairs = [(i, j) for i in range(kept) for j in range(i + 1)]
    got = projected.agg(*[F.covar_pop(F.get("z", F.lit(i)), F.get("z", F.lit(j))) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(got, pairs))


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """All embeddings on their four leading components, at unit variance."""
    return whiten(read_table(spark, source, "embeddings"))
