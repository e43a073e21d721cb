"""A reproducible shuffle into shards, computed from row numbers alone.

A Feistel network permutes the numbers ``0 .. n - 1``.  It works on pairs of
digits in base ``m``, the square root of ``n`` rounded up, so it permutes
``m * m`` numbers; a number that leaves the range is permuted again until it
is back ("cycle walking"), which keeps the whole a permutation.  Permuted number ``p`` goes to shard
``p % shards``, slot ``p // shards``: no row needs to know any other, shards
differ by at most one row, and :func:`place` finds a row without any table.
"""

from __future__ import annotations

import math
import struct

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch.llm.tables import keep

ROUNDS = 4
# Walks this long are needed with a chance below 16**-64, or never where n is small.
_WALK = 66


def _side(n: int) -> int:
    return max(1, math.isqrt(max(n, 1) - 1) + 1)


def _permute(x: Column, side: int, seed: int) -> Column:
    right = x % side
    left = F.call_function("div", x, F.lit(side))
    for r in range(ROUNDS):
        left, right = right, (left + F.pmod(F.xxhash64(right, F.lit(seed * ROUNDS + r).cast("long")), F.lit(side))) % side
    return left * side + right


def shuffled_number(row: Column, n: int, seed: int = 0) -> Column:
    """Where the permutation of ``0 .. n - 1`` sends row number ``row``."""
    side = _side(n)
    once = _permute(row, side, seed)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(_WALK)), once,
                         lambda x, _: F.when(x < n, x).otherwise(_permute(x, side, seed)))
    return F.when(once < n, once).otherwise(walked)


def place(row: int, n: int, shards: int, seed: int = 0) -> tuple[int, int]:
    """Shard and slot of row number ``row`` of ``n``, without Spark."""
    side = _side(n)
    while True:
        left, right = divmod(row, side)
        for r in range(ROUNDS):
            h = xxhash.xxh64_intdigest(struct.pack("<q", right), 42)
            h = xxhash.xxh64_intdigest(struct.pack("<q", seed * ROUNDS + r), h)
            h -= (h >> 63) << 64
            left, right = right, (left + h % side) % side
        row = left * side + right
        if row < n:
            return row % shards, row // shards


def row_numbers(rows: DataFrame, order: list[str], number: str = "row_number") -> tuple[DataFrame, int]:
    """``rows`` with gapless numbers from 0 in the order of ``order``, and how many there are.

    Rows are sorted over all partitions; each partition numbers its own rows and
    adds the sizes of those before it.  Only those sizes, one per partition,
    meet in one place.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = keep(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_at", 33).alias("_part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    sizes = keep(sizes.select("_part", "_size", before.alias("_before")), "sizes")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    at = F.col("_at").bitwiseAND((1 << 33) - 1)
    numbered = placed.withColumn("_part", part).join(sizes, "_part").withColumn(number, F.col("_before") + at)
    return numbered.drop("_part", "_at", "_size", "_before"), total


def shard_documents(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's shard and slot, with the size and CRC-32 of its text.

    ``size`` is the UTF-8 length plus 8 (the record's length field).  A null
    text counts as empty; null ids sort first; rows equal in id and text are
    interchangeable, so ties don't change the result.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    numbered, total = row_numbers(rows, ["doc_id", "text_crc32", "size"])
    target = numbered.withColumn("_to", shuffled_number(F.col("row_number"), total, seed))
    return target.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                         (F.col("_to") % shards).cast("int").alias("shard"),
                         F.expr(f"_to div {shards}").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
