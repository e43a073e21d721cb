"""The alert while the day still runs: what a site has spent and earned so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.operators.snapshots import (
    cost_rows_for_local_days,
    cost_snapshot_totals,
    revenue_rows_for_days,
    revenue_snapshot_totals,
)


def known_revenue(cost_totals: DataFrame, revenue_totals: DataFrame) -> DataFrame:
    """Each cost snapshot with the day's latest revenue snapshot not after it (``revenue``, ``revenue_at``).

    The two series of snapshots are merged per site and day and read in time
    order; a day of one site has few snapshots, whatever the number of raw rows.
    """
    spent = cost_totals.select("site_id", "date", "instant", F.coalesce("cost", F.lit(0.0)).alias("cost"),
                               F.lit(None).cast("struct<revenue:double,revenue_at:timestamp>").alias("known"))
    earned = revenue_totals.select(
        "site_id", "date", "instant", F.lit(None).cast("double").alias("cost"),
        F.struct((F.coalesce("revenue_micros", F.lit(0.0)) / F.lit(config.REVENUE_DIVISOR)).alias("revenue"),
                 F.col("instant").alias("revenue_at")).alias("known"))
    # A range frame takes in both snapshots of one instant.
    so_far = Window.partitionBy("site_id", "date").orderBy("instant").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = spent.unionByName(earned).withColumn("known", F.max_by(
        "known", F.when(F.col("known").isNotNull(), F.col("instant"))).over(so_far))
    return merged.where(F.col("cost").isNotNull()).select(
        "site_id", "date", "instant", "cost", F.coalesce("known.revenue", F.lit(0.0)).alias("revenue"),
        F.col("known.revenue_at").alias("revenue_at"))


def intraday_spend_guard(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                         max_revenue: float = config.MAX_REVENUE, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Cost snapshots at which a site had spent while the revenue known by then was at most ``max_revenue``.

    A row rests only on snapshots up to its own instant, so a run during the day
    gives the rows that the finished day keeps.
    """
    cost_totals = cost_snapshot_totals(cost_rows_for_local_days(costs, start, end, tz).where("site_id != 0"))
    revenue_totals = revenue_snapshot_totals(revenue_rows_for_days(revenue, start, end).where("site_id != 0"))
    flagged = known_revenue(cost_totals, revenue_totals).where(
        (F.col("cost") > 0) & (F.col("revenue") <= F.lit(max_revenue)))
    return flagged.select(F.col("date").alias("report_date"), "site_id", F.col("instant").alias("snapshot_at"),
                          "cost", "revenue", "revenue_at")
