"""Whiten embeddings with distributed block matrices.

The different vectors are centred, numbered and put into an MLlib
``BlockMatrix``. Its transpose times itself is the scatter matrix, whose
eigenvectors the driver finds, since its size is that of one vector squared.
The block matrix times the whitening matrix then projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.shared import finite_vector, scaled_vector, stored

BLOCK_BYTES = 16 << 20  # size of one block of rows
BLOCKS_EACH = 4  # blocks that one task multiplies

RESULT = (
    "component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _numbered(df: DataFrame) -> DataFrame:
    """Number the rows from 0 without gaps in ``row``. ``df`` is a stored table with an increasing id ``place``."""
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    starts = starts.select("part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return (  # one row for each written partition
        df.withColumn("part", part)
        .join(F.broadcast(starts), "part")
        .withColumn("row", F.col("start") + F.col("place") - F.col("first"))
        .drop("part", "start", "first", "place")
    )


def _gram(blocks: BlockMatrix, row_blocks: int) -> np.ndarray:
    """``blocks`` transposed times itself, with the rows spread over tasks.

    The Python method lacks the last argument of the JVM one, without which a
    product this small is computed by a single task.
    """
    splits = -(-row_blocks // BLOCKS_EACH)
    left, right = blocks.transpose()._java_matrix_wrapper, blocks._java_matrix_wrapper
    product = left.call("multiply", right._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened components of ``vectors(vec_id, embedding)``, one row for each vector and component.

    Components x count as floor(``scale`` * x), within 2^24 either way. Mean and
    covariance are those of the ``n`` different vectors. ``component`` counts
    from 1 by falling variance, and ``explained`` is its share of all variance.
    ``whitened`` has mean 0 and variance 1 over the different vectors, and
    ``identity_error`` is the largest difference of its measured covariance
    from the identity. ``deviation`` is the squared distance from the mean times
    n squared, and NULL where that exceeds 64 bits.

    Rows whose vector is NULL or holds NULL or non-finite components are left
    out. Repeated rows return each. The most frequent length among the different
    vectors counts (the shorter on ties); vectors of other lengths return one
    row without a component. Components without variance, as with a single
    vector, have a NULL ``whitened``.
    """
    spark = vectors.sparkSession
    rows = vectors.where(finite_vector("embedding")).select("vec_id", scaled_vector("embedding", scale).alias("x"))
    distinct = stored(rows.select("x").distinct())
    lengths = distinct.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).count()
    chosen = lengths.orderBy(F.desc("count"), "length").first()
    if chosen is None:
        return rows.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in RESULT.split(", ")])
    length, n = chosen
    fit = stored(distinct.where(F.size("x") == length).withColumn("place", F.monotonically_increasing_id()))
    sums = dict(fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())  # one for each component
    sums = [sums[i] for i in range(length)]

    means = F.array(*[F.lit(s / n) for s in sums])
    centred = _numbered(fit).select("row", array_to_vector(F.zip_with("x", means, lambda a, b: a - b)).alias("vector"))
    per_block = max(1, BLOCK_BYTES // (8 * length))
    row_blocks = -(-n // per_block)
    centred = MLUtils.convertVectorColumnsFromML(centred, "vector")
    blocks = IndexedRowMatrix(centred, n, length).toBlockMatrix(per_block, length)
    blocks.persist(StorageLevel.DISK_ONLY)  # read by both sides of the first product and by the second

    variances, directions = np.linalg.eigh(_gram(blocks, row_blocks) / n)
    total = max(float(variances.sum()), 0.0)
    top = np.argsort(-variances, kind="stable")[:components]
    spread = [i for i in top.tolist() if variances[i] > total * 1e-12]

    found = _numbered(fit).select("row", "x")
    if spread:
        weights = directions[:, spread] / np.sqrt(variances[spread])
        local = Matrices.dense(*weights.shape, weights.ravel(order="F").tolist())
        whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), length, len(spread))
        projected = blocks.multiply(whitening).toIndexedRowMatrix()
        projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
        projected = MLUtils.convertVectorColumnsToML(projected, "vector")
        projected = stored(projected.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened")))
        found = found.join(projected, "row")
        pairs = [(i, j) for i in range(len(spread)) for j in range(i, len(spread))]
        value = [F.col("whitened")[i] for i in range(len(spread))]
        measured = projected.agg(*[F.covar_pop(value[i], value[j]) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(measured, pairs))
    else:
        found, error = found.withColumn("whitened", F.array().cast("array<double>")), None

    def squared(offset):
        return offset.cast("decimal(19,0)") * offset.cast("decimal(19,0)")

    offsets = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda a, s: F.lit(n).cast("long") * a - s)
    deviation = F.aggregate(
        offsets, F.lit(0).cast("decimal(38,0)"), lambda done, o: (done + squared(o)).cast("decimal(38,0)")
    )
    each = [
        F.struct(
            F.lit(k + 1).alias("component"),
            F.get("whitened", F.lit(k)).alias("whitened"),
            F.lit(max(float(variances[i]), 0.0) / total if total else None).cast("double").alias("explained"),
        )
        for k, i in enumerate(top.tolist())
    ]
    fitted = stored(found.select("x", deviation.try_cast("long").alias("deviation"), F.array(*each).alias("each")))
    result = rows.join(fitted, "x", "left").select("vec_id", "deviation", F.inline_outer("each"))
    return result.select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
