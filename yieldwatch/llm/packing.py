"""Packing token sequences into training windows with minimum slack.

Documents are cut into full windows and one remainder.  How remainders combine
depends only on how many there are of each length, so the plan is made from a
histogram with one entry per length: for the longest length left, a subset-sum over a
bitset finds the lengths that fill the window closest to its capacity, and the
same filling is repeated while its lengths last.  The plan is a short list of
fillings; every remainder then finds its place in it from its rank among the
pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch.llm.tables import keep
from yieldwatch.llm.tokens import WordTokenizer

CAPACITY = 4096


def best_filling(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths and how many of each come closest to ``capacity`` together, the longest present length included.

    ``counts[l]`` pieces of length ``l`` are left.  Bit ``s`` of a bitset says that
    the sum ``s`` can be reached; each length is offered in powers of two up to its count, and the bitset
    after each offer is kept to walk the best sum back to its parts.
    """
    lengths = np.flatnonzero(counts)[::-1]
    first = int(lengths[0])
    room = capacity - first
    full = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in map(int, lengths):
        most = min(int(counts[length]) - (length == first), room // length)
        size = 1
        while most > 0:
            take = min(size, most)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & full
            most -= take
            size *= 2
        if reach >> room & 1:
            break
    left = reach.bit_length() - 1
    filling = {first: 1}
    for length, take, before in reversed(steps):
        if not before >> left & 1:
            filling[length] = filling.get(length, 0) + take
            left -= length * take
    return filling


def plan_windows(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """``(repeats, filling)`` until no piece is left; a filling maps a length to its pieces in one window."""
    counts, plan = counts.astype(np.int64).copy(), []
    while counts.any():
        filling = best_filling(counts, capacity)
        repeats = min(int(counts[length]) // n for length, n in filling.items())
        for length, n in filling.items():
            counts[length] -= repeats * n
        plan.append((repeats, filling))
    return plan


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    A null or empty text gives the one piece ``[end_id]``.  Every input row is
    cut for itself, rows with equal or null ids too.  ``ids`` is null unless
    ``with_ids``; ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).encode
        for batch in batches:
            for first, ids, bounds in encode(batch.column(1)):
                rows = [[] for _ in range(6)]
                for i in range(len(bounds) - 1):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start:start + capacity]
                        for column, value in zip(rows, (first + i, start, len(piece), zlib.crc32(piece), len(own), piece)):
                            column.append(value)
                at, start, length, crc, total = (np.array(c, dtype=np.int64) for c in rows[:5])
                if with_ids:
                    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    kept = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows[5]).astype(np.int32)))
                else:
                    kept = pa.nulls(len(at), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *map(pa.array, (start, length, crc, total)), kept],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
        # A worker would hold it until its next task.
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every piece keeps its other columns.

    Full pieces are windows of their own.  The histogram of the other lengths,
    at most ``capacity`` numbers, is all that the driver sees, and the plan
    made from it, a row per filling and length, is all that is broadcast.
    """
    spark = pieces.sparkSession
    placed = keep(pieces.withColumn("_at", F.monotonically_increasing_id()), "pieces")
    part = F.shiftright("_at", 33)
    # Ranks within a length: each file part counts its own pieces, then adds those of earlier parts.
    inside = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_at")) - 1
    sizes = placed.groupBy("length", part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    ranked = placed.select("_at", "length", part.alias("_part")).withColumn("_inside", inside).join(
        sizes.withColumn("_before", before), ["length", "_part"])
    ranked = ranked.select("_at", "length", (F.col("_before") + F.col("_inside")).alias("_rank"))

    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    full, counts[capacity] = int(counts[capacity]), 0
    rows, used, sequence = [(capacity, 0, full, 1, 0, 0)], np.zeros(capacity + 1, dtype=np.int64), full
    for repeats, filling in plan_windows(counts, capacity):
        offset = 0
        for length, n in filling.items():
            rows.append((length, int(used[length]), int(used[length]) + repeats * n, n, sequence, offset))
            used[length] += repeats * n
            offset += length * n
        sequence += repeats
    by_length = {}
    for row in sorted(rows):
        by_length.setdefault(row[0], []).append(row[1:])
    plan = spark.sparkContext.broadcast({k: np.array(v, dtype=np.int64) for k, v in by_length.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, length, rank = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            sequence_id, offset = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
            for l in np.unique(length):
                mine = np.flatnonzero(length == l)
                table = plan.value[int(l)]
                row = table[np.searchsorted(table[:, 0], rank[mine], side="right") - 1]
                k = rank[mine] - row[:, 0]
                sequence_id[mine] = row[:, 3] + k // row[:, 2]
                offset[mine] = row[:, 4] + k % row[:, 2] * l
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sequence_id), pa.array(offset)],
                                             ["_at", "sequence_id", "offset"])

    where = ranked.mapInArrow(place, "_at long, sequence_id long, offset long")
    return placed.join(where, "_at").drop("_at")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = CAPACITY,
                   with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of whole documents with their place in windows of ``capacity`` tokens.

    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(token_pieces(docs, tokenizer, end_id, capacity, with_ids, id_col, text_col), capacity)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return packed.select(*columns, *["ids"] * with_ids)
