"""Whitening of vectors on distributed block matrices."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.llm.vectors import sound

WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """Every usable vector with its components as floor(scale * x) in ``x``; the other columns stay.

    Vectors that are null or empty, or hold null or non-finite components, are left out.
    """
    embedding = F.col("embedding").cast("array<double>")
    return vectors.filter(sound(embedding)).withColumn("x", F.transform(embedding, lambda c: F.floor(c * scale).cast("long"))).drop("embedding")


def by_length(rows: DataFrame, schema: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` applied apart to the vectors ``x`` of each length, and its results together."""
    lengths = sorted(r[0] for r in rows.select(F.size("x")).distinct().collect())
    return reduce(DataFrame.unionByName, [work(rows.filter(F.size("x") == n)) for n in lengths], rows.sparkSession.createDataFrame([], schema))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder, with a gapless ``row`` number from 0 in the order of the tasks."""
    place = F.monotonically_increasing_id()  # the task in the upper bits, the row within it in the lower 33
    kept = written(df.withColumn("_part", F.shiftright(place, 33)).withColumn("_at", place.bitwiseAND(F.lit((1 << 33) - 1))), name)
    sizes = sorted(map(tuple, kept.groupBy("_part").count().collect()))
    starts = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    first = df.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "_part long, _first long")  # a row for each task
    return kept.join(F.broadcast(first), "_part").withColumn("row", F.col("_first") + F.col("_at")).drop("_part", "_at", "_first")


def block_matrix(rows: DataFrame, centre: np.ndarray, n_rows: int, block_rows: int) -> BlockMatrix:
    """Blocks of the vectors ``x`` less ``centre``, each at its ``row``; rows that are missing are zero."""
    centred = F.zip_with(F.col("x").cast("array<double>"), F.lit(centre.tolist()), lambda x, c: x - c)
    placed = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(placed, n_rows, len(centre)).toBlockMatrix(block_rows, len(centre))


def scatter(a: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix, as a local array.

    The result is one block, which a plain ``multiply`` computes in one task. The JVM's method also takes a
    number of tasks that multiply a share of the rows each, before their products are added.
    """
    shares = int(a.numRows() // (4 * a.rowsPerBlock)) + 1
    product = a.transpose()._java_matrix_wrapper.call("multiply", a._java_matrix_wrapper._java_model, shares)
    return BlockMatrix(product, a.colsPerBlock, a.colsPerBlock).toLocalMatrix().toArray()


def projected(a: BlockMatrix, directions: np.ndarray) -> BlockMatrix:
    """Each row of ``a`` times each column of ``directions``."""
    rows = a.blocks.context.parallelize(list(enumerate(directions.tolist())), 1)
    return a.multiply(IndexedRowMatrix(rows, *directions.shape).toBlockMatrix(*directions.shape))


def whitened(vectors: DataFrame, components: int = 4, scale: float = 256.0, block_rows: int = 8_192) -> DataFrame:
    """Vectors centred and turned so that their components are uncorrelated, each with variance 1.

    ``vectors`` holds ``vec_id`` and ``embedding``; a component c counts as the whole number floor(scale * c). Mean
    and covariance are those of the distinct vectors, whose number is ``n``. The directions are the covariance's
    eigenvectors, by falling eigenvalue; of equal eigenvalues, any orthogonal directions.

    Returns for each vector, copies included, and each of the first ``components`` directions: ``whitened``, the
    direction's share of the variance (``explained``), the exact sum over all dimensions of (n * x - sum)^2
    (``deviation``) and how far the covariance of the result is from the identity at most (``identity_error``).

    Vectors that are null or empty, or hold null or non-finite components, are left out. Those of different
    lengths are whitened apart. Directions without variance are left out, so equal vectors alone give no rows.
    """
    rows = whole_numbers(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), scale)

    def whiten(rows: DataFrame) -> DataFrame:
        rows = numbered(rows, "whole")
        fitted = written(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct")
        sums = [s for _, s in sorted(map(tuple, fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect()))]
        total, n = rows.count(), fitted.count()
        mean = np.array(sums) / n
        centred = block_matrix(fitted, mean, total, block_rows)
        values, directions = np.linalg.eigh(scatter(centred) / n)
        largest = np.argsort(-values)[:components]
        largest = largest[values[largest] > 1e-12 * max(values.max(), 1)]
        if not len(largest):
            return rows.sparkSession.createDataFrame([], WHITENED)
        turn = directions[:, largest] / np.sqrt(values[largest])
        error = np.abs(scatter(projected(centred, turn)) / n - np.eye(len(largest))).max()

        result = projected(block_matrix(rows, mean, total, block_rows), turn).toIndexedRowMatrix()
        points = callMLlibFunc("getIndexedRows", result._java_matrix_wrapper._java_model)  # as a DataFrame, not through Python
        apart = F.zip_with("x", F.lit(sums), lambda x, s: (x * n - s).cast("decimal(19,0)"))
        deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda s, d: (s + d * d).cast("decimal(38,0)"))
        explained = F.lit((values[largest] / values.sum()).tolist())
        return (
            rows.select("vec_id", "row", deviation.alias("deviation"))
            .join(points.select(F.col(points.columns[0]).alias("row"), vector_to_array(points.columns[1]).alias("point")), "row")
            .select("vec_id", "deviation", F.posexplode("point").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))
        )

    return by_length(rows, WHITENED, whiten)
