"""Approximate counts for very large portfolios.

Sketches keep a bounded state per partition and merge, so these run in one
pass with map-side combining, whatever the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_distinct_counts(revenue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per stored date: approximate distinct sites and non-null domains, exact row count.

    HyperLogLog++ with a relative standard deviation of ``rsd`` (1% by default)
    keeps estimates within a few percent of the exact count.
    """
    return revenue.groupBy("date").agg(
        F.approx_count_distinct("site_id", rsd).alias("approx_sites"),
        F.approx_count_distinct("domain", rsd).alias("approx_domains"),
        F.count("*").alias("n_rows"),
    )
