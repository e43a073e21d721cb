"""Daily figures per site: cost, revenue, margin, revenue per thousand requests or
visitors, anomalies, and their weekly roll-up.

Each figure comes from the site's latest snapshot of the day (see
:mod:`yieldwatch.operators.snapshots`).  The per-day aggregates are all keyed by
``(site_id, date)`` and hash-partitioned on it, so the joins that line them up
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.operators.requests import positive_requests, requests_by_day
from yieldwatch.operators.visitors import daily_site_visitors
from yieldwatch.operators.snapshots import (
    cost_rows_for_local_days,
    cost_snapshot_totals,
    latest_cost,
    latest_revenue,
    revenue_rows_for_days,
    revenue_snapshot_totals,
)


def daily_latest_cost(costs: DataFrame, start: dt.date, end: dt.date,
                      tz: str = config.BUSINESS_TZ) -> DataFrame:
    """``(site_id, date, cost)`` from the latest cost snapshot of each local day."""
    return latest_cost(cost_snapshot_totals(cost_rows_for_local_days(costs, start, end, tz)))


def daily_latest_revenue(revenue: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(site_id, date, revenue, domain)`` from the latest revenue snapshot of each date."""
    return latest_revenue(revenue_snapshot_totals(revenue_rows_for_days(revenue, start, end))).drop("instant")


def site_daily_profitability(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                             tz: str = config.BUSINESS_TZ) -> DataFrame:
    """One row per site and day with cost or revenue rows; the missing side is 0."""
    cost = daily_latest_cost(costs, start, end, tz)
    rev = daily_latest_revenue(revenue, start, end).select("site_id", "date", "revenue")
    joined = cost.join(rev, ["site_id", "date"], "full_outer")
    cost_col = F.coalesce(F.col("cost"), F.lit(0.0))
    rev_col = F.coalesce(F.col("revenue"), F.lit(0.0))
    return joined.select(
        "site_id", "date", cost_col.alias("cost"), rev_col.alias("revenue"), (rev_col - cost_col).alias("margin")
    )


def revenue_per_thousand_requests(revenue: DataFrame, requests: DataFrame, start: dt.date,
                                  end: dt.date) -> DataFrame:
    """Latest-snapshot revenue per thousand positive ad requests, per site and day."""
    req = positive_requests(requests, start, end).groupBy("site_id", "date").agg(
        F.sum("requests").alias("total_requests")
    )
    rev = daily_latest_revenue(revenue, start, end).select("site_id", "date", "revenue")
    joined = req.join(rev, ["site_id", "date"], "left")
    return joined.select(
        "site_id",
        "date",
        "total_requests",
        "revenue",
        (F.col("revenue") * F.lit(1000.0) / F.col("total_requests")).alias("revenue_per_1000"),
    )


def site_daily_scorecard(costs: DataFrame, revenue: DataFrame, requests: DataFrame, responses: DataFrame,
                         start: dt.date, end: dt.date, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """One row per site and day with cost, revenue or positive requests.

    Missing cost, revenue or requests are 0.  ``visitors`` sums, over the
    distinct domains of the site's positive request rows of the day, each
    domain's visitors from the visitors table; null when none of them has a
    row.  A shared domain counts for each of its sites.
    """
    cost = daily_latest_cost(costs, start, end, tz)
    rev = daily_latest_revenue(revenue, start, end).select("site_id", "date", "revenue")
    # Visitors join the daily detail per domain; one aggregation then gives the site's
    # requests and its visitors (null when no domain has any), from a single scan.
    seen = daily_site_visitors(responses, start, end).select("domain", "date", "visitors")
    detail = requests_by_day(requests, start, end).join(seen, ["domain", "date"], "left")
    req = detail.groupBy("site_id", "date").agg(
        F.sum("total_requests").alias("total_requests"), F.sum("visitors").alias("visitors")
    )
    keys = ["site_id", "date"]
    joined = cost.join(rev, keys, "full_outer").join(req, keys, "full_outer")
    return joined.select(
        "site_id",
        "date",
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("total_requests"), F.lit(0)).cast("bigint").alias("total_requests"),
        F.col("visitors").cast("bigint").alias("visitors"),
    )


def revenue_per_thousand_visitors(scorecard: DataFrame) -> DataFrame:
    """Latest-snapshot revenue per thousand visitors, per site and day, from the scorecard.

    Only site-days whose request domains have visitors are kept (the
    scorecard's ``visitors`` is not null); the ratio is null when they sum
    to 0.  Shared domains count for each of their sites, as in the scorecard.
    """
    return scorecard.where(F.col("visitors").isNotNull()).select(
        "site_id", "date", "revenue", "visitors",
        F.when(F.col("visitors") > 0,
               F.col("revenue") * F.lit(1000.0) / F.col("visitors")).alias("revenue_per_1000_visitors"),
    )


def weekly_portfolio_summary(scorecard: DataFrame) -> DataFrame:
    """The daily scorecard rolled up by calendar week, Monday first, for the weekly review.

    Only the scorecard's days count, so a week cut by the range is partial;
    ``n_days`` says how many of its days have rows.  ``visitors`` is null when
    no site-day of the week has visitors, and ``revenue_per_1000_requests`` is
    null when the week has no positive requests.  The scorecard has one row
    per site and day, so this is one small aggregation (a handful of rows per
    task) whatever the size of the raw tables.
    """
    week = F.date_sub(F.col("date"), F.weekday(F.col("date"))).alias("week_start")
    weekly = scorecard.groupBy(week).agg(
        F.count_distinct("date").alias("n_days"),
        F.count_distinct("site_id").alias("n_sites"),
        F.sum("cost").alias("cost"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_requests").cast("bigint").alias("total_requests"),
        F.sum("visitors").cast("bigint").alias("visitors"),
    )
    return weekly.select(
        "week_start", "n_days", "n_sites", "cost", "revenue",
        (F.col("revenue") - F.col("cost")).alias("margin"),
        "total_requests", "visitors",
        F.when(F.col("total_requests") > 0,
               F.col("revenue") * F.lit(1000.0) / F.col("total_requests")).alias("revenue_per_1000_requests"),
    )


def revenue_anomalies(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                      baseline_days: int = 14, min_history: int = 7, z_threshold: float = 3.0,
                      drop_ratio: float = 0.5, tz: str = config.BUSINESS_TZ, history_days: int = 60) -> DataFrame:
    """Flag days whose revenue or cost departs from the site's own recent pattern.

    The baseline of a day is the mean and standard deviation of the site's
    previous ``baseline_days`` days (the day itself excluded), computed with a
    window over each site's short daily series.  A day is flagged when it has
    at least ``min_history`` earlier days and its revenue falls below
    ``drop_ratio`` of the baseline mean, or its revenue or cost lies more than
    ``z_threshold`` standard deviations from the mean.  These are the days on
    which earnings drift toward the alert threshold before it fires.  The
    ``history_days`` days before ``start`` are read as well, for the baselines.
    """
    daily = site_daily_profitability(costs, revenue, start - dt.timedelta(days=history_days), end, tz)
    history = Window.partitionBy("site_id").orderBy("date").rowsBetween(-baseline_days, -1)
    with_base = daily.select(
        "site_id",
        "date",
        "cost",
        "revenue",
        F.count("revenue").over(history).alias("history_days"),
        F.avg("revenue").over(history).alias("revenue_mean"),
        F.stddev_samp("revenue").over(history).alias("revenue_std"),
        F.avg("cost").over(history).alias("cost_mean"),
        F.stddev_samp("cost").over(history).alias("cost_std"),
    )

    def zscore(value: str, mean: str, std: str) -> F.Column:
        return F.when(F.col(std) > 0, (F.col(value) - F.col(mean)) / F.col(std))

    scored = with_base.withColumn("revenue_z", zscore("revenue", "revenue_mean", "revenue_std")).withColumn(
        "cost_z", zscore("cost", "cost_mean", "cost_std")
    )
    enough = F.col("history_days") >= min_history
    revenue_drop = enough & (F.col("revenue_mean") > 0) & (F.col("revenue") < F.col("revenue_mean") * drop_ratio)
    revenue_out = enough & (F.abs(F.col("revenue_z")) > z_threshold)
    cost_out = enough & (F.abs(F.col("cost_z")) > z_threshold)
    reason = F.concat_ws(
        ",",
        F.when(revenue_drop, F.lit("revenue_drop")),
        F.when(revenue_out, F.lit("revenue_outlier")),
        F.when(cost_out, F.lit("cost_outlier")),
    )
    in_range = F.col("date") >= F.lit(start).cast("date")
    return scored.where(in_range & (revenue_drop | revenue_out | cost_out)).select(
        "site_id", "date", "cost", "revenue", "history_days", "revenue_mean", "revenue_z", "cost_mean", "cost_z",
        reason.alias("reasons"),
    )


def site_margin_trend(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                      days: int = 7, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Per site and day: margin over the last ``days`` days and over the ``days`` before.

    Both sums run over calendar days (a range window on the day number), so
    days without figures count as nothing rather than shifting the window.
    ``change`` is the recent sum minus the earlier one; sorting by it ranks
    sites by how fast their margin deteriorates.  The window runs over each
    site's daily series, one row per day, from the days before ``start`` on.
    """
    daily = site_daily_profitability(costs, revenue, start - dt.timedelta(days=2 * days - 1), end, tz)
    day_number = F.unix_date(F.col("date"))
    by_site = Window.partitionBy("site_id").orderBy(day_number)
    recent = F.sum("margin").over(by_site.rangeBetween(-(days - 1), 0))
    earlier = F.sum("margin").over(by_site.rangeBetween(-(2 * days - 1), -days))
    return daily.select(
        "site_id", "date", recent.alias("margin_recent"), earlier.alias("margin_earlier")
    ).where(F.col("date") >= F.lit(start).cast("date")).withColumn(
        "change", F.col("margin_recent") - F.col("margin_earlier"))


def revenue_change_drivers(scorecard: DataFrame) -> DataFrame:
    """Each site's revenue change from week to week, split into visitors, requests per visitor and revenue per request.

    The effects change one factor at a time, in that order, and add up to the whole change; they are null
    where visitors aren't known for both weeks, or the week before had no visitors or requests.  Weeks run from
    Monday to Sunday, and only whole weeks between the scorecard's first and last day count.
    """
    whole = scorecard.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    week = F.date_trunc("week", "date").cast("date").alias("week_start")
    weekly = scorecard.where("site_id != 0").groupBy("site_id", week).agg(
        F.sum("revenue").alias("revenue"), F.sum("total_requests").alias("requests"), F.sum("visitors").alias("visitors"))
    first, last = whole.select("first").scalar(), whole.select("last").scalar()
    weekly = weekly.where((F.col("week_start") >= first) & (F.date_add("week_start", 6) <= last))
    before = weekly.select("site_id", F.date_add("week_start", 7).alias("week_start"),
                           *[F.col(c).alias(f"previous_{c}") for c in ("revenue", "requests", "visitors")])
    pairs = weekly.join(before, ["site_id", "week_start"])
    known = F.col("visitors").isNotNull() & (F.col("previous_visitors") != 0) & (F.col("previous_requests") != 0)
    visitors = F.try_divide("visitors", "previous_visitors")
    requests = F.try_divide("requests", "previous_requests")
    earned = F.col("previous_revenue")
    return pairs.select(
        "site_id", "week_start", "previous_revenue", "revenue",
        F.when(known, earned * (visitors - 1)).alias("visitors_effect"),
        F.when(known, earned * (requests - visitors)).alias("requests_effect"),
        F.when(known, F.col("revenue") - earned * requests).alias("yield_effect"))
