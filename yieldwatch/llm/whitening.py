"""Whitened embeddings: uncorrelated components of unit variance, by distributed matrix products.

Vectors are rounded to whole numbers first, so that their sums are exact on any
number of executors.  The centred rows become a block matrix; its transpose times
itself is the scatter matrix, whose eigenvectors (a small local problem) make the
whitening matrix, and a second product projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from yieldwatch.llm.tables import keep

COMPONENTS = 32
# Entries are multiplied by this and rounded down; the shift keeps them positive.
SCALE, SHIFT = 64, 1_000_000
ROWS_PER_BLOCK = 1024
# Blocks that one task multiplies and adds up before the parts of all tasks meet.
BLOCKS_PER_TASK = 64
# Directions with less variance than this share of the largest are rounding errors, and can't be scaled to one.
LEAST_VARIANCE = 1e-10


class Whitening(NamedTuple):
    rows: DataFrame           # _row, whitened (array of components)
    explained: list[float]    # share of the total variance, by component
    identity_error: float     # how far the covariance of the whitened rows is from the identity


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(_row, id, x)``: the usable vectors as whole numbers, rows numbered from 0.

    Vectors that are null or empty, or hold null or non-finite entries, are left out, and so are those
    that differ in length from most.  Entries beyond 2**40 in size count as 2**40.
    """
    entries = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    limit = F.lit(float(1 << 40))
    x = F.transform(entries, lambda c: (F.floor(F.greatest(F.least(c, limit), -limit) * SCALE) + SHIFT).cast("long"))
    usable = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    placed = keep(usable.select(F.col(id_col).alias("id"), x.alias("x"), F.monotonically_increasing_id().alias("_at")),
                  "whole-vectors")
    width = placed.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is not None:
        placed = placed.where(F.size("x") == width[0])
    # Each stored part numbers its own rows after those of earlier parts; there is one size per part.
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.max(F.col("_at").bitwiseAND((1 << 33) - 1)).alias("_last"))
    before = F.sum(F.col("_last") + 1).over(Window.orderBy("_part")) - F.col("_last") - 1
    numbered = placed.withColumn("_part", part).join(sizes.select("_part", before.alias("_before")), "_part")
    return numbered.select((F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).alias("_row"), "id", "x")


def totals(whole: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are, and their exact sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                n, total = n + len(batch), total + batch.column(0).flatten().to_numpy().reshape(len(batch), -1).sum(0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()])], ["n", "total"])

    parts = whole.select("x").mapInArrow(add, "n long, total array<long>")
    sums = parts.select("n", F.posexplode("total")).groupBy("pos").agg(
        F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).orderBy("pos").collect()
    return (sums[0].n if sums else 0), np.array([int(r.total) for r in sums], dtype=object)


def _blocks(rows: DataFrame, width: int) -> BlockMatrix:
    """``(_row, array)`` rows as a block matrix as wide as they are."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.toDF("index", "a").select("index", array_to_vector("a").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, 0, width).toBlockMatrix(ROWS_PER_BLOCK, width)


def _scatter(matrix: BlockMatrix, rows: int) -> np.ndarray:
    """The matrix's transpose times itself.

    All row blocks add to the one result, so the product is split along the rows: every task adds
    up some blocks, and only its sum, as wide as a row, travels on.
    """
    splits = max(1, -(-rows // (ROWS_PER_BLOCK * BLOCKS_PER_TASK)))
    width = matrix.numCols()
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def whiten(whole: DataFrame, n: int, total: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """Project the centred rows of :func:`whole_vectors` on their leading directions, scaled to unit variance.

    Directions without variance are left out.  Vectors of a few thousand entries are
    meant: their covariance is decomposed on the driver.
    """
    mean = F.lit([float(s) / n for s in total])
    centred = keep(whole.select("_row", F.zip_with("x", mean, lambda x, m: x - m).alias("a")), "centred")
    # Every product reads the blocks twice, once for each side.
    matrix = _blocks(centred, len(total)).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = _scatter(matrix, n) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    used = min(components, int((values > LEAST_VARIANCE * max(values[0], 0)).sum()))
    if not used:
        return Whitening(whole.select("_row", F.array().cast("array<double>").alias("whitened")), [], 0.0)
    whitening = directions[:, :used] / np.sqrt(values[:used])
    local = Matrices.dense(len(total), used, whitening.ravel(order="F").tolist())
    context = whole.sparkSession.sparkContext
    projected = matrix.multiply(BlockMatrix(context.parallelize([((0, 0), local)], 1), len(total), used))
    rows = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    rows = keep(rows.select(F.col("index").alias("_row"), vector_to_array("vector").alias("whitened")), "whitened")
    matrix._java_matrix_wrapper.call("blocks").unpersist(False)
    result = _blocks(rows, used).persist(StorageLevel.MEMORY_AND_DISK)
    error = np.abs(_scatter(result, n) / n - np.eye(used)).max()
    result._java_matrix_wrapper.call("blocks").unpersist(False)
    return Whitening(rows, (values[:used] / np.trace(covariance)).tolist(), float(error))


def _deviations(whole: DataFrame, n: int, total: np.ndarray) -> DataFrame:
    """``(_row, id, deviation)``: the squared distance of ``n`` times the row from the sum, exact; null beyond 64 bits."""
    sums = [int(s) for s in total]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2).flatten().to_numpy().reshape(len(batch), len(sums))
            largest = n * max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) + max(map(abs, sums), default=0)
            fits = largest < 1 << 62
            apart = x * n - np.array(sums, dtype=np.int64) if fits else x.astype(object) * n - np.array(sums, dtype=object)
            if fits and len(sums) * int(np.abs(apart).max(initial=0)) ** 2 >= 1 << 63:
                apart = apart.astype(object)
            squares = [int(v) for v in (apart * apart).sum(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([v if v < 1 << 63 else None for v in squares], pa.int64())],
                ["_row", "id", "deviation"])

    return whole.mapInArrow(measure, StructType([*whole.select("_row", "id").schema.fields, StructField("deviation", LongType())]))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Each usable vector's whitened components, a row for each, from the one of most variance on.

    ``n`` vectors were fitted, ``deviation`` is the exact squared distance of ``n`` times the (whole-number)
    vector from the sum of all, ``explained`` the component's share of the variance, and
    ``identity_error`` the largest entry by which the result's covariance differs from the identity.  Repeated
    rows count and appear each time.  No usable vector, or none that differs, gives no row.
    """
    whole = whole_vectors(vectors, id_col, vector_col)
    n, total = totals(whole)
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        empty = whole.select(F.col("id").alias("vec_id")).limit(0)
        return empty.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")])
    done = whiten(whole, n, total, components)
    explained = F.lit(done.explained or [0.0])
    rows = _deviations(whole, n, total).join(done.rows, "_row").select("id", "deviation", F.posexplode("whitened").alias("_c", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("_c") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("_c")).alias("explained"), F.lit(done.identity_error).alias("identity_error"))
