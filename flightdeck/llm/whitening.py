"""Whiten vectors: rotate and scale them so that their components are uncorrelated and of equal variance.

Centred rows are laid out as a distributed block matrix.  Its transpose times
itself gives the scatter, whose eigenvectors are found on the driver, as they
fit there with the square of the dimensions.  Another block multiplication
projects all rows.  Components are whole numbers, so that sums and means are
exact and don't depend on the order of the rows; scale real numbers first.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.storage import stored

# Rows in a block of the matrix.
BLOCK_ROWS = 1024

# Directions with less than this share of the largest variance count as constant.
LEAST_VARIANCE = 1e-12

# Components from here on, in either direction, are out of range.
LIMIT = 1 << 40


def _product(a: BlockMatrix, b: BlockMatrix, splits: int) -> BlockMatrix:
    """a times b, summed in so many tasks for each block of the result; Python's own method has one task for each."""
    return BlockMatrix(a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, splits), a.rowsPerBlock, b.colsPerBlock)


def whiten(vectors: DataFrame, *, id: str = "vec_id", vector: str = "vector", components: int = 32, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The whitened components of each vector of whole numbers (``array<bigint>``), by falling variance.

    Returns ``id``, ``n`` (vectors in the fit), ``deviation`` (n squared times
    the squared distance from the mean, exact), ``whitened``, ``explained`` (the
    share of all variance along each component) and ``identity_error`` (how far
    the covariance of the result is from the identity, at most).  Constant
    directions have no component, so equal vectors get none.  Vectors that are
    NULL or empty, hold NULL or values out of range, or have another length than
    most are left out.  Rows that repeat an id count each.
    """
    x = F.col(vector)
    rows = vectors.select(F.col(id).alias("id"), x.alias("x")).where((F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull() & v.between(-LIMIT, LIMIT)))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = length["size"] if length else 1
    rows = stored(rows.where(F.size("x") == size).withColumn("place", F.monotonically_increasing_id()), "vectors")

    # Each written partition has its own run of whole blocks; rows that don't exist count as zero.
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    extent = rows.agg(F.count("*").alias("n"), (F.max(part) + 1).alias("parts"), (F.max(within) + 1).alias("rows")).first()
    n, sums = extent.n, [0] * size
    for total in rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect():
        sums[total["at"]] = total["x"]
    stride = -(-(extent["rows"] or 1) // block_rows) * block_rows
    scaled = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: n * x - s)
    rows = rows.select("id", (part * stride + within).alias("row"), scaled.alias("scaled"))
    deviation = F.aggregate("scaled", F.lit(0).cast("long"), lambda total, x: total + x * x)
    result = rows.select(F.col("id").alias(id), F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), "row")

    if n:
        centred = rows.select("row", array_to_vector(F.transform("scaled", lambda x: x / F.lit(float(n)))).alias("vector"))
        matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), extent.parts * stride, size).toBlockMatrix(block_rows, size)
        covariance = _product(matrix.transpose(), matrix, extent.parts).toLocalMatrix().toArray() / n
        variance, directions = np.linalg.eigh((covariance + covariance.T) / 2)
        kept = np.argsort(-variance, kind="stable")[:components]
        kept = kept[variance[kept] > max(LEAST_VARIANCE * variance.max(), 0)]
    if not n or not len(kept):
        return result.drop("row").withColumns({"whitened": F.array().cast("array<double>"), "explained": F.array().cast("array<double>"), "identity_error": F.lit(None).cast("double")})

    weights = directions[:, kept] / np.sqrt(variance[kept])
    weights = BlockMatrix(vectors.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(*weights.shape, weights.ravel("F")))], 1), size, len(kept))
    projected = matrix.multiply(weights)
    error = np.abs(_product(projected.transpose(), projected, extent.parts).toLocalMatrix().toArray() / n - np.eye(len(kept))).max()
    blocks = projected.blocks.map(lambda block: (block[0][0], block[1].toArray().tolist())).toDF("block long, rows array<array<double>>")
    whitened = blocks.select("block", F.posexplode("rows").alias("at", "whitened")).select((F.col("block") * block_rows + F.col("at")).alias("row"), "whitened")
    explained = F.array(*[F.lit(float(v)) for v in variance[kept] / np.trace(covariance)])
    return result.join(whitened, "row").drop("row").withColumns({"explained": explained, "identity_error": F.lit(float(error))})
