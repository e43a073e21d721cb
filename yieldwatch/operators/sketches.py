"""Distinct sites and domains of any date range, from one small summary per day.

Distinct counts of days don't add up, but their sketches merge: a day's
summary holds a HyperLogLog sketch of its sites and one of its domains, of a few
kilobytes whatever the day's size, and the sum of its requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: a standard error of about 0.8 %.
SKETCH_BITS = 14


def daily_summaries(requests: DataFrame) -> DataFrame:
    """Per date with positive requests: sketches of its sites and of its non-null domains, and all requests."""
    positive = requests.where((F.col("requests") > 0) & F.col("date").isNotNull())
    return positive.groupBy("date").agg(
        F.hll_sketch_agg("site_id", SKETCH_BITS).alias("sites"),
        # An empty text leaves no trace in a sketch, so every domain gets a letter in front.
        F.hll_sketch_agg(F.concat(F.lit("d"), F.col("domain")), SKETCH_BITS).alias("domains"),
        F.sum("requests").alias("total_requests"),
    )


def trailing_ranges(summaries: DataFrame, lengths: list[int]) -> DataFrame:
    """For each summarised date, the ranges of ``lengths`` days that end on it."""
    length = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("length")
    return summaries.select("date", length).select(
        F.date_sub("date", F.col("length") - 1).alias("start_date"), F.col("date").alias("end_date"))


def distinct_counts(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct sites and domains, and the exact requests, of each ``(start_date, end_date)``.

    Ranges without any summarised day give 0.
    """
    keys = ["start_date", "end_date"]
    ranges = ranges.select(*keys).distinct()
    days = ranges.select(*keys, F.explode(F.sequence("start_date", "end_date")).alias("date"))
    merged = days.join(summaries, "date").groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("approx_sites"),
        F.hll_sketch_estimate(F.hll_union_agg("domains")).alias("approx_domains"),
        F.sum("total_requests").alias("total_requests"),
    )
    return ranges.join(merged, keys, "left").fillna(0, ["approx_sites", "approx_domains", "total_requests"])


def single_range(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The one range ``start..end``, for :func:`distinct_counts`."""
    day = "cast('{:%Y-%m-%d}' as date)"
    return summaries.sparkSession.range(1).selectExpr(f"{day.format(start)} start_date", f"{day.format(end)} end_date")
