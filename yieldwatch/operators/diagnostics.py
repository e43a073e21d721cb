"""Diagnostics that look at whole days instead of the latest snapshot.

They answer the questions a person asks when the alert looks wrong: what does
the day add up to if every snapshot is summed, which sites have no revenue row
at all, how far the naive total overstates the snapshot figure, and which
revenue snapshots were taken after their stored day ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.columns import snapshot_instant, utc_date
from yieldwatch.operators.ranking import top_k
from yieldwatch.operators.snapshots import cost_rows_for_local_days


def daily_cost(costs: DataFrame, day: dt.date, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Each site's cost on local ``day`` summed over every row; positive sums only."""
    rows = cost_rows_for_local_days(costs, day, day, tz)
    return rows.groupBy("site_id").agg(F.sum("cost").alias("cost")).where(F.col("cost") > 0)


def daily_revenue(revenue: DataFrame, day: dt.date,
                  divisor: float = config.REVENUE_DIVISOR) -> DataFrame:
    """Each site's revenue dated ``day`` summed over every row."""
    rows = revenue.where(F.col("date") == F.lit(day).cast("date"))
    return rows.groupBy("site_id").agg((F.sum("revenue_micros") / F.lit(divisor)).alias("revenue"))


def daily_low_revenue(revenue: DataFrame, day: dt.date, max_revenue: float = config.MAX_REVENUE,
                      divisor: float = config.REVENUE_DIVISOR) -> DataFrame:
    """Sites whose whole-day revenue is at most ``max_revenue`` (null sums dropped)."""
    return daily_revenue(revenue, day, divisor).where(F.col("revenue") <= F.lit(max_revenue))


def sites_with_revenue(revenue: DataFrame, day: dt.date) -> DataFrame:
    """Distinct sites with at least one revenue row dated ``day``."""
    return revenue.where(F.col("date") == F.lit(day).cast("date")).select("site_id").distinct()


def top_cost_sites(costs: DataFrame, day: dt.date, k: int = config.TOP_K,
                   tz: str = config.BUSINESS_TZ) -> DataFrame:
    """The ``k`` sites with the highest whole-day cost, ranked."""
    return top_k(daily_cost(costs, day, tz), [F.col("cost").desc(), F.col("site_id").asc()], k,
                 ["site_id", "cost"])


def lowest_revenue_sites(revenue: DataFrame, day: dt.date, max_revenue: float = config.MAX_REVENUE,
                         k: int = config.TOP_K) -> DataFrame:
    """The ``k`` sites with the lowest whole-day revenue at most ``max_revenue``, ranked."""
    low = daily_low_revenue(revenue, day, max_revenue)
    return top_k(low, [F.col("revenue").asc(), F.col("site_id").asc()], k, ["site_id", "revenue"])


def cost_without_revenue(costs: DataFrame, revenue: DataFrame, day: dt.date, k: int = config.TOP_K,
                         tz: str = config.BUSINESS_TZ) -> DataFrame:
    """The ``k`` costliest sites of local ``day`` with no revenue row dated ``day``."""
    missing = daily_cost(costs, day, tz).join(sites_with_revenue(revenue, day), "site_id", "left_anti")
    return top_k(missing, [F.col("cost").desc(), F.col("site_id").asc()], k, ["site_id", "cost"])


def day_sample_rows(revenue: DataFrame, day: dt.date, n: int = config.DAY_SAMPLE_ROWS) -> DataFrame:
    """At most ``n`` raw revenue rows dated ``day``, for a person to look at."""
    return revenue.where(F.col("date") == F.lit(day).cast("date")).limit(n)


def cost_total_gap(costs: DataFrame, day: dt.date, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Per site: latest-snapshot cost against the sum of every cost row of local ``day``."""
    rows = cost_rows_for_local_days(costs, day, day, tz)
    per_instant = rows.groupBy("site_id", snapshot_instant("timestamp").alias("instant")).agg(
        F.sum("cost").alias("cost"), F.count("*").alias("n_rows")
    )
    return per_instant.groupBy("site_id").agg(
        F.max_by("cost", "instant").alias("latest_cost"),
        F.sum("cost").alias("all_rows_cost"),
        F.count("*").alias("n_snapshots"),
        F.sum("n_rows").alias("n_rows"),
    )


def late_revenue_snapshots(revenue: DataFrame) -> DataFrame:
    """Site-days with revenue snapshots taken after the stored date ended (UTC)."""
    late = utc_date("timestamp") > F.col("date")
    per_day = revenue.groupBy("site_id", "date").agg(
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col("timestamp"))).alias("first_late_ts"),
        F.max(snapshot_instant("timestamp")).alias("latest_instant"),
    )
    return per_day.where(F.col("late_rows") > 0).select(
        "site_id",
        "date",
        "late_rows",
        "first_late_ts",
        (utc_date("latest_instant") > F.col("date")).alias("latest_is_late"),
    )
