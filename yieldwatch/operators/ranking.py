"""Top-k lists and positional selection.

A ranked list is cut with ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of at most ``k`` rows per partition;
only those ``k`` rows are numbered, so no window ever runs over the whole table
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(rows: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``order`` must end in the row's key so the ranking has no ties.
    """
    head = rows.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *columns)


def parse_selection(selection, n_items: int | None = None) -> list[int] | None:
    """Normalise a selection: ``'all'`` gives None, ``'top10'`` gives 1..10, a list its positions.

    Repeated positions count once and non-positive ones are dropped; positions
    past the end of the list are dropped by the caller's join, or here when
    ``n_items`` is known.  An empty result is an error rather than "all".
    """
    if selection is None or selection == "all":
        return None
    if isinstance(selection, str):
        text = selection.strip().lower()
        if text.startswith("top"):
            count = int(text[3:] or 10)
            positions = list(range(1, count + 1))
        else:
            positions = [int(p) for p in text.replace(",", " ").split()]
    else:
        positions = [int(p) for p in selection]
    kept = sorted({p for p in positions if p >= 1 and (n_items is None or p <= n_items)})
    if not kept:
        raise ValueError("no valid position in the selection")
    return kept
