"""The analytics site list, as fetched page by page.

Each registry page stores the service's JSON array of ``{"domain": ...,
"timezone": ...}`` objects.  The list is ordered by page, then by array order;
a site's 1-based position in that order is how people pick sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch.functions.json import json_string_field, parsed


def site_registry(pages: DataFrame) -> DataFrame:
    """One row per listed entry: ``(position, domain)``.

    A body that is not a JSON array contributes nothing.  ``domain`` is the
    entry's ``domain`` when it is a JSON string, decoded but otherwise as
    written, else null.  Positions run 1, 2, 3, ... over all pages without gaps.

    Elements are numbered within their page on the executors; only one small
    row per page (its element count) is ordered globally to turn page order into
    position offsets.
    """
    entries = listed_entries(pages)
    sizes = entries.groupBy("page").agg(F.count("*").alias("n"))
    offsets = sizes.select(
        "page",
        F.coalesce(
            F.sum("n").over(Window.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    numbered = entries.join(offsets, "page")
    return numbered.select(
        (F.col("offset") + F.col("idx") + F.lit(1)).cast("bigint").alias("position"), "domain"
    )


def listed_entries(pages: DataFrame) -> DataFrame:
    """``(page, idx, domain)`` of every listed entry, unnumbered."""
    elements = pages.select(
        "page",
        F.posexplode(F.try_variant_get(parsed(F.col("body")), "$", "array<variant>")).alias("idx", "item"),
    )
    return elements.select("page", "idx", json_string_field(F.col("item"), "domain").alias("domain"))


def registered_domains(registry: DataFrame) -> DataFrame:
    """Distinct non-null domains of the site list, exact strings.

    Accepts the numbered list or the raw pages; membership needs no position,
    so raw pages skip the numbering.
    """
    if "body" in registry.columns:
        registry = listed_entries(registry)
    return registry.where(F.col("domain").isNotNull()).select("domain").distinct()
