"""Whitening of embeddings: uncorrelated components of equal variance, by distributed block matrices.

Centred vectors become the rows of an MLlib BlockMatrix. The matrix times its transpose gives the
scatter, whose eigenvectors are found on the driver (it has one row per dimension, however many
vectors there are), and a second multiplication projects every vector. The long side of the
scatter's product is cut into splits that are added up, so no task gets all blocks.

Whole numbers are centred at the whole number next to their mean. So the scatter is a sum of whole
numbers, exact and small to send, and the rest of the mean, under one half, is taken off afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callJavaFunc, callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.common import written

#: Rows of a block, and blocks that one task multiplies.
BLOCK, TOGETHER = 1024, 16

PLACED = StructType().add("at", StructType().add("i", "long").add("j", "long")).add("block", MatrixUDT())


@dataclass
class Moments:
    """Number of vectors, the sum of each dimension and the covariance (divided by their number)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def origin(self) -> np.ndarray:
        """What vectors are centred at: of whole numbers the one next to the mean."""
        mean = self.sums / max(self.n, 1)
        return np.rint(mean) if self.sums.dtype == np.int64 else mean

    @property
    def rest(self) -> np.ndarray:
        """The mean as seen from the origin."""
        return (self.sums - self.n * self.origin.astype(self.sums.dtype)) / max(self.n, 1)


@dataclass
class Whitening:
    """What turns a vector into whitened components: column k of `matrix` projects on component
    k + 1, and `explained` has each one's share of the total variance."""

    moments: Moments
    matrix: np.ndarray
    explained: np.ndarray


def numbered(rows: DataFrame, label: str) -> DataFrame:
    """rows as a written table with a matrix row index, `at`. Each part of the table starts a new
    block; the indexes that it leaves out stand for rows of zeros, which add nothing."""
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), label)
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    last = rows.agg(F.max(place)).first()[0] or 0
    return rows.withColumn("at", part * (last // BLOCK + 1) * BLOCK + place)


def entries(vectors: pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def blocks(rows: DataFrame, origin: np.ndarray) -> BlockMatrix:
    """The vectors of rows (at, vector) minus the origin as a matrix one block wide, each in row `at`."""

    def block(number: int, at: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        dense = np.zeros((BLOCK, len(origin)))
        dense[at % BLOCK] = vectors - origin
        values = pa.ListArray.from_arrays([0, dense.size], pa.array(dense.ravel()))
        none = pa.nulls(1, pa.list_(pa.int32()))
        sizes = [pa.array([n], pa.int32()) for n in dense.shape]
        matrix = [pa.array([1], pa.int8()), *sizes, none, none, values, pa.array([True])]
        names = [f.name for f in MatrixUDT.sqlType()]
        index = pa.StructArray.from_arrays([pa.array([number]), pa.array([0])], ["i", "j"])
        return pa.RecordBatch.from_arrays([index, pa.StructArray.from_arrays(matrix, names)], ["at", "block"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, vectors = np.zeros(0, np.int64), np.zeros((0, len(origin)), origin.dtype)
        for batch in batches:
            at, vectors = np.r_[at, batch["at"].to_numpy()], np.r_[vectors, entries(batch["vector"])]
            edges = [0, *np.flatnonzero(np.diff(at // BLOCK)) + 1]
            for a, b in zip(edges, edges[1:]):
                yield block(int(at[a] // BLOCK), at[a:b], vectors[a:b])
            at, vectors = at[edges[-1] :], vectors[edges[-1] :]  # may go on in the next batch
        if len(at):
            yield block(int(at[0] // BLOCK), at, vectors)

    last = rows.agg(F.max("at")).first()[0]
    placed = rows.select("at", "vector").mapInArrow(cut, PLACED)
    shape = BLOCK, len(origin), (last // BLOCK + 1) * BLOCK, len(origin)
    return BlockMatrix(callMLlibFunc("createBlockMatrix", placed, *shape), *shape[:2])


def rows_of(product: BlockMatrix, column: str) -> DataFrame:
    """at and the array `column` of every row of a matrix that is one block wide."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, matrix in zip(batch[0].field(0).to_pylist(), batch[1]):
                shape = matrix["numRows"].as_py(), matrix["numCols"].as_py()
                values = matrix["values"].values.to_numpy()
                dense = values.reshape(shape) if matrix["isTransposed"].as_py() else values.reshape(shape[::-1]).T
                arrays = pa.ListArray.from_arrays(np.arange(0, dense.size + 1, shape[1], np.int32), pa.array(dense.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(index * BLOCK + np.arange(shape[0])), arrays], ["at", column])

    placed = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model)
    return placed.mapInArrow(cut, f"at long, {column} array<double>")


def summed(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors of rows (vector)."""
    kind = rows.schema["vector"].dataType.elementType.typeName()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = entries(batch["vector"]).sum(0)
                columns = [np.arange(len(values)), np.full(len(values), batch.num_rows), values]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["k", "n", "total"])

    parts = rows.select("vector").mapInArrow(add, f"k long, n long, total {kind}")
    found = parts.groupBy("k").agg(F.sum("n"), F.sum("total")).orderBy("k").collect()
    return (found[0][1] if found else 0), np.array([r[2] for r in found], np.int64 if kind == "long" else float)


def moments_of(rows: DataFrame) -> Moments:
    """Moments of the vectors of rows (at, vector), which have one length and are long or double."""
    n, sums = summed(rows)
    moments = Moments(n, sums, np.zeros((len(sums), len(sums))))
    if n:
        tall = blocks(rows, moments.origin).cache()
        splits = tall.numRowBlocks // TOGETHER + 1
        sides = [m._java_matrix_wrapper._java_model for m in (tall.transpose(), tall)]
        scatter = BlockMatrix(callJavaFunc(rows.sparkSession.sparkContext, sides[0].multiply, sides[1], splits), *moments.covariance.shape)
        moments.covariance = scatter.toLocalMatrix().toArray() / n - np.outer(moments.rest, moments.rest)
    return moments


def fit(rows: DataFrame, components: int = 16) -> Whitening:
    """Whitening by the vectors of rows (at, vector), for up to `components` components by
    falling variance. Components without any variance are left out."""
    moments = moments_of(rows)
    values, vectors = np.linalg.eigh(moments.covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > values.max(initial=0) * len(values) * 1e-14
    values, vectors, total = values[real][:components], vectors[:, real][:, :components], np.trace(moments.covariance)
    return Whitening(moments, vectors / np.sqrt(values), values / total)


def project(rows: DataFrame, whitening: Whitening) -> DataFrame:
    """at and whitened (one double per component) of each of rows (at, vector)."""
    spark, matrix, moments = rows.sparkSession, whitening.matrix, whitening.moments
    if not matrix.size:
        return spark.createDataFrame([], "at long, whitened array<double>")
    only = spark.sparkContext.parallelize([((0, 0), DenseMatrix(*matrix.shape, matrix.ravel("F")))], 1)
    product = blocks(rows, moments.origin).multiply(BlockMatrix(only, *matrix.shape))
    shift = F.lit((moments.rest @ matrix).tolist())
    return rows_of(product, "found").select("at", F.zip_with("found", shift, lambda x, y: x - y).alias("whitened"))


def whitened(rows: DataFrame, components: int = 16) -> tuple[DataFrame, Whitening, float]:
    """The vectors of `rows`, whitened, with the whitening and its error.

    rows has a column `vector` (an array of long or double) and any others. The result has all of
    them and `whitened`; the error is the largest difference between the covariance of the whitened
    vectors and the identity matrix. Equal vectors count once in all means and covariances.
    Vectors that are null, hold a null, NaN or infinite entry, or differ in length from most
    others are left out. Without two different vectors there are no components.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    rows = numbered(rows.drop("at", "whitened", "first").where(F.size("vector") > 0).where(finite), "vectors")
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (length[0] if length else 0))
    different = numbered(rows.groupBy("vector").agg(F.min("at").alias("first")), "different-vectors")
    whitening = fit(different, components)
    first = different.select(F.col("first").alias("at"), F.lit(True).alias("first"))
    found = written(rows.join(project(rows, whitening), "at").join(first, "at", "left"), "whitened")
    again = moments_of(found.where("first").select("at", F.col("whitened").alias("vector")))
    error = np.abs(again.covariance - np.eye(len(again.covariance))).max(initial=0)
    return found.drop("at", "first"), whitening, float(error)
