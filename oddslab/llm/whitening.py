"""Whitening of embeddings by distributed block matrices.

Centred rows are indexed and cut into blocks.  The transposed matrix times itself is
the scatter of all rows; only this square of the vectors' length reaches the driver,
where its eigenvectors give the whitening matrix.  A second product of block matrices
projects the rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslab.operators.ordered import global_rank
from oddslab.storage import new_run_dir

#: Row blocks whose products one task adds up.
_BLOCKS_A_TASK = 16


class Whitening(NamedTuple):
    """Projected rows and what they were projected by."""

    rows: DataFrame  # the given columns and ``whitened`` (array<double>), first component first
    count: int  # distinct vectors fitted
    sums: list[int]  # their sum in each dimension
    explained: list[float]  # each component's share of the total variance
    identity_error: float  # largest entry of the whitened covariance minus the identity


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` whose vector has entries, all of them finite numbers, and the commonest
    length (the longer one on a tie)."""

    def bad(entry: Column) -> Column:
        value = F.coalesce(entry.cast("double"), F.lit(float("nan")))
        return F.isnan(value) | (F.abs(value) == float("inf"))

    good = rows.where((F.size(vector) > 0) & ~F.exists(vector, bad))
    lengths = good.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.where(F.size(vector) == (lengths["length"] if lengths else 0))


def _block_matrix(rows: DataFrame, vector: str, centre: np.ndarray, rows_per_block: int) -> BlockMatrix:
    centred = F.zip_with(vector, F.lit(centre.tolist()), lambda x, mean: x - mean)
    numbered = rows.select("index", array_to_vector(centred).alias("vector"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(numbered, "vector"))
    return indexed.toBlockMatrix(rows_per_block, len(centre)).persist(StorageLevel.MEMORY_AND_DISK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """``matrix`` transposed, times itself.

    The result is a single block.  The plain product would gather all rows in the one
    task that owns it; the split of the shared dimension, which only the JVM's method
    offers, adds up the blocks in many tasks first."""
    splits = -(-matrix.numRowBlocks // _BLOCKS_A_TASK)
    left = matrix.transpose()
    product = left._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, vector: str, components: int, order: str, rows_per_block: int = 1024) -> Whitening:
    """Project ``vector`` (array<long>, all of one length) on its leading principal
    components, each scaled to unit variance.

    Every distinct vector counts once for means and covariance, however many rows have
    it.  Components without variance are left out, so a table with a single distinct
    vector, or an empty one, has none.  ``order`` names the column by which rows are
    numbered; ties and nulls in it do no harm."""
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    # Numbers are written, so that a repeated task can't deal them out anew.
    global_rank(vectors, [order], "index").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    global_rank(rows.select(vector).distinct(), [vector], "index").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    count = distinct.count()
    by_place = distinct.select(F.posexplode(vector).alias("place", "x")).groupBy("place").agg(F.sum("x").alias("total"))
    sums = [r["total"] for r in by_place.orderBy("place").collect()]
    if count < 2:
        return Whitening(rows.drop("index").withColumn("whitened", F.array().cast("array<double>")), count, sums, [], 0.0)

    centre = np.array([s / count for s in sums])
    fitted = _block_matrix(distinct, vector, centre, rows_per_block)
    values, directions = np.linalg.eigh(_scatter(fitted) / count)
    values, directions = values[::-1], directions[:, ::-1]
    kept = int((values[:components] > values.sum() * 1e-12).sum())
    scaled = directions[:, :kept] / np.sqrt(values[:kept])
    by = BlockMatrix(
        spark.sparkContext.parallelize([((0, 0), DenseMatrix(*scaled.shape, scaled.ravel(order="F")))], 1), len(centre), kept
    )
    projected = fitted.multiply(by)
    fitted_again = _scatter(BlockMatrix(projected._java_matrix_wrapper._java_model, rows_per_block, kept)) / count
    identity_error = float(np.abs(fitted_again - np.eye(kept)).max())

    everything = _block_matrix(rows, vector, centre, rows_per_block)
    whitened = callMLlibFunc("getIndexedRows", everything.multiply(by).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened.select("index", vector_to_array("vector", "float64").alias("whitened")).write.parquet(f"{folder}/whitened")
    for matrix in (fitted, everything):
        matrix._java_matrix_wrapper.call("blocks").unpersist(False)
    joined = rows.join(spark.read.parquet(f"{folder}/whitened"), "index").drop("index")
    return Whitening(joined, count, sums, (values[:kept] / values.sum()).tolist(), identity_error)


def whitened_embeddings(embeddings: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """One row per usable vector and component: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.

    Entries are rounded down to multiples of ``1 / steps`` first, so that sums and
    ``deviation`` (the squared distance from the mean, times the squared number ``n`` of
    distinct vectors) are exact; a deviation beyond 64 bits is null.  Rows whose vector is
    null, empty, of an uncommon length, or holds null or non-finite entries are left out.
    Repeated rows are projected each; other columns are ignored."""
    vectors = finite_vectors(embeddings.select("vec_id", "embedding"), "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps)).alias("x")
    )
    found = whiten(vectors, "x", components, "vec_id")
    exact = "decimal(38,0)"
    parts = F.zip_with("x", F.lit(found.sums or [0]), lambda x, total: (x * found.count - total).cast("decimal(19,0)"))
    deviation = F.aggregate(parts, F.lit(0).cast(exact), lambda acc, part: (acc + part * part).cast(exact))
    explained = F.lit(found.explained or [0.0])
    return found.rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def whitened_embeddings_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened vectors of all ``embeddings`` of a data folder."""
    return whitened_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
