"""Breakdowns that explain an alert: which campaign spends, which ad unit earns,
when a site's domain changed, and how a late restatement changed a day's revenue.

All of them start from the same snapshot rules as the alert (latest instant per
site and day, timestamps cut to seconds), so their figures add up to the
alert's: campaign costs sum to the site's snapshot cost, and ad-unit revenues
to its snapshot revenue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.columns import snapshot_instant, utc_date
from yieldwatch.operators.snapshots import (
    cost_rows_for_local_days,
    latest_revenue,
    revenue_rows_for_days,
    revenue_snapshot_totals,
)


def campaign_daily_cost(costs: DataFrame, start: dt.date, end: dt.date, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Per site, campaign and local day: the campaign's cost in the site's latest snapshot.

    ``share`` is the campaign's part of the site's snapshot cost (null when that
    cost is 0 or null).  Rows are first combined per campaign and instant on the
    map side; the site's latest instant comes from those few rows.
    """
    rows = cost_rows_for_local_days(costs, start, end, tz)
    per_campaign = rows.groupBy(
        "site_id", "date", snapshot_instant("timestamp").alias("instant"), "campaign_id"
    ).agg(F.sum("cost").alias("cost"))
    latest = per_campaign.groupBy("site_id", "date").agg(F.max("instant").alias("instant"))
    current = per_campaign.join(latest, ["site_id", "date", "instant"])
    site_total = F.sum("cost").over(Window.partitionBy("site_id", "date"))
    return current.select(
        "site_id", "date", "campaign_id", "cost",
        F.try_divide(F.col("cost"), site_total).alias("share"),
    )


def ad_unit_revenue_share(revenue: DataFrame, day: dt.date,
                          divisor: float = config.REVENUE_DIVISOR) -> DataFrame:
    """Per site and ad unit: revenue in the site's latest snapshot of ``day`` and its share."""
    rows = revenue_rows_for_days(revenue, day, day)
    per_unit = rows.groupBy("site_id", snapshot_instant("timestamp").alias("instant"), "ad_unit").agg(
        F.sum("revenue_micros").alias("revenue_micros")
    )
    latest = per_unit.groupBy("site_id").agg(F.max("instant").alias("instant"))
    current = per_unit.join(latest, ["site_id", "instant"])
    revenue_col = F.col("revenue_micros") / F.lit(divisor)
    site_total = F.sum("revenue_micros").over(Window.partitionBy("site_id")) / F.lit(divisor)
    return current.select(
        "site_id", "ad_unit", revenue_col.alias("revenue"), F.try_divide(revenue_col, site_total).alias("share")
    )


def site_domain_changes(revenue: DataFrame, start: dt.date, end: dt.date, lookback_days: int = 60) -> DataFrame:
    """Site-days whose latest-snapshot domain differs from the site's previous day with revenue.

    The window runs over each site's short daily series (one row per day), so
    a site holding many rows still has only one row per day here.  A previous
    day before ``start`` counts up to ``lookback_days`` back, one in the range always.
    """
    first = start - dt.timedelta(days=lookback_days)
    daily = latest_revenue(revenue_snapshot_totals(revenue_rows_for_days(revenue, first, end)))
    daily = daily.where(F.col("domain").isNotNull()).select("site_id", "date", "domain")
    by_day = Window.partitionBy("site_id").orderBy("date")
    with_previous = daily.select(
        "site_id", "date", "domain",
        F.lag("date").over(by_day).alias("previous_date"),
        F.lag("domain").over(by_day).alias("previous_domain"),
    )
    return with_previous.where(
        (F.col("date") >= F.lit(start).cast("date"))
        & ((F.col("previous_date") >= F.lit(start).cast("date")) | (F.date_diff("date", "previous_date") <= lookback_days))
        & F.col("previous_domain").isNotNull() & (F.col("previous_domain") != F.col("domain"))
    ).select("site_id", "date", "previous_date", "previous_domain", "domain")


def revenue_restatements(revenue: DataFrame, divisor: float = config.REVENUE_DIVISOR) -> DataFrame:
    """Site-days whose counting snapshot was taken after the stored date ended (UTC).

    ``revenue_before`` is the revenue of the last snapshot taken on the stored
    date itself (null when there is none); ``revenue_after`` that of the
    restatement which counts; ``change`` their difference.
    """
    totals = revenue_snapshot_totals(revenue)
    late = utc_date("instant") > F.col("date")
    per_day = totals.groupBy("site_id", "date").agg(
        F.max_by(F.struct("instant", "revenue_micros"), "instant").alias("latest"),
        F.max_by(F.col("revenue_micros"), F.when(~late, F.col("instant"))).alias("before_micros"),
        F.max(F.when(~late, F.lit(1))).alias("has_before"),
    )
    restated = per_day.where(utc_date(F.col("latest.instant")) > F.col("date"))
    after = F.col("latest.revenue_micros") / F.lit(divisor)
    before = F.when(F.col("has_before") == 1, F.col("before_micros") / F.lit(divisor))
    return restated.select(
        "site_id", "date", F.col("latest.instant").alias("restated_at"),
        before.alias("revenue_before"), after.alias("revenue_after"), (after - before).alias("change"),
    )


def alert_campaigns(costs: DataFrame, revenue: DataFrame, day: dt.date,
                    lookback_days: int = config.LOOKBACK_DAYS, max_revenue: float = config.MAX_REVENUE,
                    exclude_site_zero: bool = config.EXCLUDE_SITE_ZERO,
                    tz: str = config.BUSINESS_TZ) -> DataFrame:
    """The campaigns of each low-revenue alert site of ``day``, with their cost and share.

    ``alert_cost`` and ``alert_revenue`` are the site's rounded alert figures;
    a site's campaign costs add up to its unrounded alert cost.
    """
    from yieldwatch.operators.alerts import alert_by_day, round_money

    alert = round_money(alert_by_day(costs, revenue, day, day, lookback_days, max_revenue, exclude_site_zero, tz))
    campaigns = campaign_daily_cost(costs, day, day, tz)
    joined = alert.select("site_id", "date", "domain", F.col("cost").alias("alert_cost"),
                          F.col("revenue").alias("alert_revenue")).join(campaigns, ["site_id", "date"])
    return joined.select("site_id", "domain", "campaign_id", "cost", "share", "alert_cost", "alert_revenue")
