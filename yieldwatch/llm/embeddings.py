"""Vectors that point the same way, found in sorted projection passes.

Each pass cuts space with random planes of its own.  The sides on which a vector lies, joined to one number, sort
close vectors near each other, so each is compared only with its neighbours in
that order.  Links of all passes are united.  A larger table gets more passes, so
that it loses no more links than a small one.  Since every link of a vector leads
into its component, direct links are then counted inside components, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch.llm.blocks import compare_in_blocks
from yieldwatch.llm.components import components
from yieldwatch.llm.tables import keep, release

# Never fewer passes than this, and more for larger tables.
PASSES = 16
# So many passes are sorted at a time, which bounds the disk that their copies of the vectors take.
ROUND = 8
# The chance that a pair just close enough is compared.
RECALL = 0.99
PLANES = 32
NEIGHBOURS = 32
COSINE = 0.9


def _matrix(column) -> np.ndarray:
    """Vectors of one length, given as a list column, as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(column) -> np.ndarray:
    """The vectors of a list column at length 1, in double precision; rows without a direction are not a number."""
    values = _matrix(column).astype(np.float64)
    values[~np.isfinite(values)] = np.nan
    with np.errstate(invalid="ignore"):
        values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def passes_for(rows: int, neighbours: int = NEIGHBOURS, cosine: float = COSINE, recall: float = RECALL) -> int:
    """Passes after which two of ``rows`` vectors at ``cosine`` have met with a chance of ``recall``.

    In one pass they meet if no plane parts them before the order has narrowed
    down to ``neighbours`` vectors, and each plane halves what is left.
    """
    parted = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    met = (1 - parted) ** np.log2(max(rows / neighbours, 1))
    return PASSES if met >= 1 else max(PASSES, int(np.ceil(np.log(1 - recall) / np.log1p(-met))))


def _directions(vectors: DataFrame) -> DataFrame:
    """``(id, vector)`` of vectors that have a direction."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_size(batch):
                # Not for zeros, and not with a missing number.
                yield rows.filter(pa.array(np.isfinite(_units(rows.column(1))).all(1)))

    return keep(vectors.where("id is not null").mapInArrow(read, vectors.schema), "directions")


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, those with vectors of one length at a time; empty ones are left out."""
    sizes = np.array([len(v) if v.is_valid else 0 for v in batch.column(1)], dtype=np.int64)
    for size in np.unique(sizes[sizes > 0]):
        yield batch.take(pa.array(np.flatnonzero(sizes == size)))


def _keyed(directions: DataFrame, passes: range, planes: int, seed: int) -> DataFrame:
    """``(pass, key, size, id, vector)``: each vector's place in the order of each pass."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_size(batch):
                unit, keys = _units(rows.column(1)), []
                for k in passes:
                    cut = np.random.default_rng((seed, k, unit.shape[1])).normal(size=(unit.shape[1], planes))
                    keys.append((unit @ cut > 0) @ (1 << np.arange(planes, dtype=np.int64)))
                bounds = pa.array(np.arange(len(unit) + 1, dtype=np.int32) * len(passes))
                lists = pa.ListArray.from_arrays(bounds, pa.array(np.column_stack(keys).ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], ["id", "vector", "keys"])

    id_kind, kind = (directions.schema[c].dataType.simpleString() for c in ("id", "vector"))
    rows = directions.mapInArrow(read, f"id {id_kind}, vector {kind}, keys array<long>")
    return rows.select(F.posexplode("keys").alias("pass", "key"), F.size("vector").alias("size"), "id", "vector")


def first_connected(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places, the first one that the links between ``a`` and ``b`` lead to."""
    first = np.arange(size)
    while len(a):
        one, other = first[a], first[b]
        np.minimum.at(first, np.maximum(one, other), np.minimum(one, other))
        while (first[first] != first).any():
            first = first[first]
        apart = first[a] != first[b]
        a, b = a[apart], b[apart]
    return first


def _neighbour_links(rows: DataFrame, neighbours: int, cosine: float) -> DataFrame:
    """Each vector with the first one of its batch that close neighbours lead to, in each pass's order.

    That is one row a vector at most, and it connects all that the pairs found connect.
    """
    order = ["pass", "size", "key", "id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            # The last rows of one batch are neighbours of the first of the next.
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            new = 0 if held is None else len(held)
            place = rows["pass"].to_numpy().astype(np.int64) * (1 << 32) + rows["size"].to_numpy()
            ids = rows["id"]
            for own in np.unique(place):
                at = np.flatnonzero(place == own)
                unit = _units(rows["vector"].take(pa.array(at)))
                pairs = []
                for start in range(0, len(at), 512):
                    low, end = max(0, start - neighbours), min(start + 512, len(at))
                    back = np.arange(start, end)[:, None] - np.arange(low, end)
                    close = (unit[start:end] @ unit[low:end].T >= cosine) & (back > 0) & (back <= neighbours)
                    close[at[start:end] < new] = False
                    pairs.append(np.argwhere(close) + (start, low))
                first = first_connected(len(at), *np.concatenate(pairs).T)
                linked = np.flatnonzero(first != np.arange(len(at)))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(at[linked])).combine_chunks(),
                                                  ids.take(pa.array(at[first[linked]])).combine_chunks()], ["a", "b"])
            held = rows.slice(max(0, len(rows) - neighbours)).combine_chunks().to_batches()[0]

    kind = rows.schema["id"].dataType.simpleString()
    return keep(rows.mapInArrow(read, f"a {kind}, b {kind}").distinct(), "near-links")


def near_vectors(vectors: DataFrame, cosine: float = COSINE, passes: int | None = None, neighbours: int = NEIGHBOURS,
                 planes: int = PLANES, seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Vectors link at a cosine of at least ``cosine``, worked out in double
    precision.  Vectors that are null, empty or zero, or that hold a null or a
    number that isn't finite, link with nothing, nor do vectors of different
    lengths or rows without an id.  Ids must be unique.  Other columns are ignored.
    Unless ``passes`` is given, it follows from the number of vectors.
    """
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(
        "array<float>" if single else "array<double>").alias("vector"))
    directions = _directions(vectors)
    passes = passes or passes_for(directions.count(), neighbours, cosine)
    links = []
    for first in range(0, passes, ROUND):
        some = range(first, min(first + ROUND, passes))
        links.append(_neighbour_links(_keyed(directions, some, planes, seed), neighbours, cosine))
        release(vectors.sparkSession)
    groups = components(reduce(DataFrame.union, links))
    members = directions.join(groups, "id").select("id", "component", "vector")

    def count(some: pa.Table, every: pa.Table) -> pa.Table:
        if not len(some) or not len(every):
            return pa.table({"id": some["id"], "n": pa.array(np.zeros(len(some), np.int64))})
        close = _units(some["vector"]) @ _units(every["vector"]).T >= cosine
        same = np.isin(some["id"].to_numpy(), every["id"].to_numpy())
        return pa.table({"id": some["id"], "n": pa.array(close.sum(1) - same)})

    kind = directions.schema["id"].dataType.simpleString()
    counted = compare_in_blocks(members, members, "component", count, f"id {kind}, n long").groupBy("id").agg(F.sum("n").alias("n"))
    found = groups.join(counted, "id")
    component = F.coalesce("component", F.col("id"))
    return vectors.select("id").join(found, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
