"""What each campaign earned: a site's revenue split over its campaigns by their paid clicks.

Revenue is known per site and cost per campaign.  The clicks a campaign sent to
the site are the only measure both sides share, so they decide its part of the
site's revenue; on a day without any clicks the cost does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.operators.breakdowns import campaign_daily_cost
from yieldwatch.operators.snapshots import latest_revenue, revenue_rows_for_days, revenue_snapshot_totals


def campaign_clicks(stats: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per site, campaign and day: ``clicks`` (never below 0) and the greatest name given that day."""
    rows = stats.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    keys = ["site_id", "campaign_id", "date"]
    per_name = rows.groupBy(*keys, "campaign_name").agg(F.sum("clicks").alias("clicks"))
    return per_name.groupBy(*keys).agg(
        F.greatest(F.coalesce(F.sum("clicks"), F.lit(0)), F.lit(0)).cast("bigint").alias("clicks"),
        F.max("campaign_name").alias("campaign_name"),
    )


def split_by_weight(rows: DataFrame, keys: list[str], amount: str, weight: str, second_weight: str) -> DataFrame:
    """``rows`` with ``part``: their share of the group's ``amount``, by ``weight``.

    Where all weights of a group are 0, ``second_weight`` (positive) decides.
    The group's totals are one small aggregate joined back on ``keys``, so a group
    with very many rows is never gathered in one task.
    """
    totals = rows.groupBy(*keys).agg(F.sum(weight).alias("_first"), F.sum(second_weight).alias("_second"))
    share = F.when(F.col("_first") > 0, F.col(weight) / F.col("_first")).otherwise(
        F.col(second_weight) / F.col("_second"))
    return rows.join(totals, keys).withColumn("part", F.col(amount) * share).drop("_first", "_second")


def campaign_return(costs: DataFrame, revenue: DataFrame, stats: DataFrame, start: dt.date, end: dt.date,
                    tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Per local day and campaign with cost: its clicks, its part of the site's revenue, and revenue per cost.

    Site 0 is left out, as its spend belongs to no site.  Best returns of a day come first.
    """
    spent = campaign_daily_cost(costs, start, end, tz).where((F.col("site_id") != 0) & (F.col("cost") > 0)).drop("share")
    earned = latest_revenue(revenue_snapshot_totals(revenue_rows_for_days(revenue, start, end)))
    rows = spent.join(campaign_clicks(stats, start, end), ["site_id", "campaign_id", "date"], "left").join(
        earned.select("site_id", "date", F.col("revenue").alias("site_revenue")), ["site_id", "date"], "left")
    rows = rows.withColumn("clicks", F.coalesce("clicks", F.lit(0).cast("bigint"))).withColumn(
        "site_revenue", F.coalesce("site_revenue", F.lit(0.0)))
    parts = split_by_weight(rows, ["site_id", "date"], "site_revenue", "clicks", "cost")
    return parts.select(
        "date", "site_id", "campaign_id", "campaign_name", "cost", "clicks", F.col("part").alias("revenue"),
        (F.col("part") / F.col("cost")).alias("return_ratio"),
    ).orderBy("date", F.col("return_ratio").desc(), "site_id", "campaign_id")
