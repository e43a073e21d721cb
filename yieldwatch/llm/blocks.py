"""Comparing all rows of a group with some of them, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_in_blocks(some: DataFrame, every: DataFrame, group: str, compare: Callable[[pa.Table, pa.Table], pa.Table],
                      schema: str, block: int = 4096, weight: Column | None = None, most: int = 1) -> DataFrame:
    """``compare(part of some, part of every)`` for each pair of blocks of each group.

    Both tables have ``id`` and the column ``group``.  A block holds about
    ``block`` rows whatever a group's size, so a large group becomes many small tasks.  With
    rows of very different length, ``weight`` gives that of each, and a block holds about ``most`` in all too.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        size = F.count("*") / block
        size = size if weight is None else F.greatest(size, F.sum(weight) / most)
        return rows.groupBy(group).agg(F.ceil(size).cast("int").alias(name))

    counts = blocks(some, "_some").join(blocks(every, "_every"), group)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        placed = rows.join(counts, group).withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        return placed.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("_some", "_every")

    keys = [group, "_some_block", "_every_block"]
    left, right = dealt(some, "_some", "_every"), dealt(every, "_every", "_some")
    # Both may stem from one table; new column identities keep the two sides apart.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)
