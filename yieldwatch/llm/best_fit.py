"""Packing whole documents into training sequences, best fit first.

Documents are taken from the longest to the shortest, and each goes into the
open sequence with the least room that still holds it (best-fit decreasing).
Sequences with equal room are interchangeable, and so are documents of equal
length.  The packing therefore runs over groups of them, counted by Spark: at
most one group per length comes in, and a segment tree over the room left finds
the tightest sequences for it.  The result, a few rows per length, tells every
document its place from its rank among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from yieldwatch.llm.byte_tokens import ByteTokenizer
from yieldwatch.llm.tables import keep

CAPACITY = 2048
# More documents than any length has; lengths and ranks are looked up as one number.
_RANKS = 1 << 48


class Room:
    """Open sequences by the room left in them, under a segment tree that finds the tightest fit.

    A leaf stands for one amount of room; a node counts the sequences below it.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, sequences: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += sequences
            node >>= 1

    def put(self, room: int, first: int, sequences: int) -> None:
        """Sequences ``first``, ``first + 1``, ... have ``room`` left."""
        if sequences and room:
            self.open[room].append((first, sequences))
            self._add(room, sequences)

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that holds ``length``."""
        node = length + self.leaves
        # Up to the first right neighbour with a sequence below it, then down to its leftmost one.
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        """Remove a group of sequences with this room: its first number and its size."""
        first, sequences = self.open[room].pop()
        self._add(room, -sequences)
        return first, sequences


class Placing(NamedTuple):
    """Documents of one length, by rank from ``start`` to ``end``, go ``each`` to a sequence from ``sequence`` on, at ``offset``."""

    length: int
    start: int
    end: int
    each: int
    sequence: int
    offset: int


def best_fit_plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[Placing]:
    """Where best-fit decreasing puts ``counts[l]`` documents of each length ``l``."""
    room, plan, opened = Room(capacity), [], 0
    for length in map(int, np.flatnonzero(counts)[::-1]):
        done, total = 0, int(counts[length])
        while done < total:
            left = room.tightest(length)
            if left is None:
                left, first, sequences = capacity, opened, -(-(total - done) // (capacity // length))
                opened += sequences
            else:
                first, sequences = room.take(left)
            # A sequence that got one stays the tightest until it can't hold another.
            each = left // length
            full = min(sequences, (total - done) // each)
            if full:
                plan.append(Placing(length, done, done + full * each, each, first, capacity - left))
                room.put(left - each * length, first, full)
                done += full * each
            elif total > done:
                last = total - done
                plan.append(Placing(length, done, total, last, first, capacity - left))
                room.put(left - last * length, first, 1)
                full, done = 1, total
            # Of newly opened sequences one may be left over here: it takes the last documents of this length next.
            room.put(left, first + full, sequences - full)
    return plan


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def whole_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id`` in one piece, or in pieces of ``capacity`` after a shorter first one.

    A null or empty text gives the one piece ``[end_id]``.  Every input row is cut for itself, rows with
    equal or null ids too.  ``ids`` is null unless ``with_ids``; ``ids_crc32`` is the CRC-32 of the
    ids as little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).encode
        for batch in batches:
            for first, ids, bounds in encode(batch.column(1)):
                rows = []
                for i in range(len(bounds) - 1):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    rows += [(first + i, piece, start, end - start, zlib.crc32(own[start:end]),
                              own[start:end].astype(np.int32) if with_ids else None)
                             for piece, (start, end) in enumerate(zip(edges, edges[1:]))]
                at, *numbers, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *(pa.array(n, t) for n, t in zip(
                        numbers, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))), pa.array(kept, pa.list_(pa.int32()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every piece keeps its other columns.

    The driver sees one count per length, at most ``capacity`` of them, and a plan of a few rows per length
    is all that is broadcast.  A length that very many pieces share is ranked in the parts that
    the pieces are stored in, so no task has to hold all of them.
    """
    spark = pieces.sparkSession
    placed = keep(pieces.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)),
                  "whole-pieces")
    sizes = placed.groupBy("length", "_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("length").orderBy("_part")) - F.col("_size")
    totals = sizes.groupBy("length").agg(F.sum("_size")).collect()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in totals:
        counts[length] = n
    table = np.array(sorted(best_fit_plan(counts, capacity)), dtype=np.int64).reshape(-1, 6)
    plan = spark.sparkContext.broadcast((table[:, 0] * _RANKS + table[:, 1], table))
    inside = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_at")) - 1
    ranked = placed.withColumn("_inside", inside).join(
        sizes.select("length", "_part", before.alias("_before")), ["length", "_part"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_inside")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = plan.value
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            _, start, _, each, sequence, offset = rows[np.searchsorted(keys, length * _RANKS + rank, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + (rank - start) // each), pa.array(offset + (rank - start) % each * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, schema)


def pack_whole_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = CAPACITY,
                         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Documents in as few sequences of at most ``capacity`` tokens as best fit finds; only longer ones are cut.

    ``tokenizer`` is a byte-level tokenizer file, by default ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.  An empty table gives an empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_best_fit(whole_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, with_ids), capacity)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return packed.select(*columns, *["ids"] * with_ids)
