"""Whitening of embeddings on their leading principal components, with MLlib's block matrices.

Centred vectors are rows of a distributed matrix of blocks.  Its product with its own transpose is the scatter
matrix, whose size depends on the dimensions alone; its eigenvectors are found on the driver, and a second block
product projects all rows on them.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.sources.tables import stored

#: Rows, and columns, of a block.
_BLOCK = 1024
#: Blocks of rows whose products one task adds up.
_BLOCKS_A_TASK = 16


def _numbered(df: DataFrame) -> DataFrame:
    """Store ``df`` with a number ``index`` from 0 on each row, without a sort or a shuffle."""
    rows = stored(df.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", 33)
    # One row for each task that wrote the table.
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("index", F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id", "_part", "_start"))


def _blocks(df: DataFrame, vector: Column, rows: int, width: int) -> BlockMatrix:
    """The block matrix whose row ``index`` is ``vector``."""
    indexed = df.select("index", array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), rows, width).toBlockMatrix(_BLOCK, _BLOCK)


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, with the dimension that they share cut into ``splits`` tasks.

    Python's own ``multiply`` lacks the number of splits and would gather all rows in one task.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, _BLOCK, _BLOCK)


def _local_blocks(df: DataFrame, matrix: np.ndarray) -> BlockMatrix:
    """A small matrix as a block matrix."""
    parts = [((i // _BLOCK, 0), Matrices.dense(len(p), p.shape[1], p.ravel("F")))
             for i in range(0, len(matrix), _BLOCK) for p in [matrix[i:i + _BLOCK]]]
    return BlockMatrix(df.sparkSession.sparkContext.parallelize(parts, 1), _BLOCK, _BLOCK, *matrix.shape)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4) -> DataFrame:
    """Project vectors on the leading eigenvectors of their covariance and scale each projection to variance 1.

    The covariance is that of the distinct vectors, so copies don't count twice; its divisor is their number.
    ``column`` is an array of numbers.  Rows where it is null, empty, or holds nulls, NaN or infinities are left
    out, and so are those of another length than the most frequent one (of equally frequent ones, the longest).
    Adds ``whitened`` (array: one value per component, by falling eigenvalue), ``explained`` (array: each
    eigenvalue's share of the total variance), ``n_distinct``, ``sums`` (array: the distinct vectors' sum per
    dimension) and ``identity_error`` (largest deviation of the covariance of ``whitened`` from the identity).
    Components without variance are left out, so fewer than two distinct vectors give empty arrays and a null
    error.  Input columns with these names are replaced.
    """
    added = ["whitened", "explained", "n_distinct", "sums", "identity_error"]
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    good = vectors.drop(*added).where(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)
    lengths = good.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    width = lengths["length"] if lengths else 0
    number = vectors.schema[column].dataType.elementType.simpleString()
    rows = _numbered(good.where(F.size(column) == width).select(F.struct("*").alias("row")))
    values = F.col(f"row.`{column}`")
    distinct = _numbered(rows.select(values.alias("x")).distinct())
    n = distinct.count()
    totals = distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).orderBy("at").collect()
    sums = np.array([float(r["s"]) for r in totals])
    exact = F.array(*[F.lit(r["s"]) for r in totals]).cast(f"array<{'long' if 'int' in number else 'double'}>")
    means = F.array(*[F.lit(float(m)) for m in sums / max(n, 1)])

    def centred(x: Column) -> Column:
        return F.zip_with(x, means, lambda a, b: a.cast("double") - b)

    eigenvalues, total = np.empty(0), 0.0
    if n > 1:
        matrix = _blocks(distinct, centred(F.col("x")), n, width).persist(StorageLevel.MEMORY_AND_DISK)
        scatter = _product(matrix.transpose(), matrix, -(-n // (_BLOCK * _BLOCKS_A_TASK))).toLocalMatrix().toArray()
        eigenvalues, axes = np.linalg.eigh((scatter + scatter.T) / (2 * n))
        total = float(np.trace(scatter)) / n
        leading = np.argsort(-eigenvalues, kind="stable")[:components]
        leading = leading[eigenvalues[leading] > max(total, 1e-300) * width * 1e-15]
        eigenvalues, axes = eigenvalues[leading], axes[:, leading]
    if not len(eigenvalues):
        nothing = F.array().cast("array<double>")
        return rows.select("row.*", nothing.alias("whitened"), nothing.alias("explained"), F.lit(n).cast("long").alias("n_distinct"),
                           exact.alias("sums"), F.lit(None).cast("double").alias("identity_error"))

    scaled = _local_blocks(vectors, axes / np.sqrt(eigenvalues))

    def project(matrix: BlockMatrix) -> DataFrame:
        product = _product(matrix, scaled, 1).toIndexedRowMatrix()
        return product.rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index long, whitened array<double>")

    pairs = [(i, j) for i in range(len(leading)) for j in range(i + 1)]
    covariance = project(matrix).agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    return rows.join(project(_blocks(rows, centred(values), rows.count(), width)), "index").select(
        "row.*", "whitened", F.array(*[F.lit(float(e / total)) for e in eigenvalues]).alias("explained"),
        F.lit(n).cast("long").alias("n_distinct"), exact.alias("sums"), F.lit(float(error)).alias("identity_error"))
