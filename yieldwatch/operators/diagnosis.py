"""Why a site is in the alert, and since when: the steps from paid click to revenue, and outages.

A visitor is paid for (clicks), arrives (visitors), sees ads (ad requests) and
earns money (revenue).  The first step that shows nothing is where to look.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.columns import local_date
from yieldwatch.operators.alerts import alert_backfill
from yieldwatch.operators.requests import positive_requests
from yieldwatch.operators.snapshots import cost_snapshot_totals, latest_cost
from yieldwatch.operators.visitors import daily_site_visitors


def latest_day_up_to(days: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """For each ``(site_id, date)`` of ``days``: the site's latest date in ``events`` up to it, as ``name``.

    Both sides are merged into one series per site and day and read in date
    order, so no row meets every earlier one.
    """
    marks = events.select("site_id", "date").distinct().withColumn("_event", F.lit(True))
    series = days.select("site_id", "date").distinct().withColumn("_asked", F.lit(True)).join(
        marks, ["site_id", "date"], "full_outer")
    up_to = Window.partitionBy("site_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(F.when(F.col("_event"), F.col("date"))).over(up_to)
    return series.select("site_id", "date", "_asked", last.alias(name)).where("_asked").drop("_asked")


def alert_diagnosis(costs: DataFrame, revenue: DataFrame, stats: DataFrame, responses: DataFrame,
                    requests: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every alert row of the range with its clicks, visitors, ad requests and the step where the money is lost.

    ``lost_at`` is ``yield`` (it earned, but too little), ``revenue`` (ads were asked for and
    paid nothing), ``requests`` (visitors saw no ads), ``visitors`` (paid clicks never arrived) or ``unknown``.
    """
    alert = alert_backfill(costs, revenue, start, end).withColumnRenamed("report_date", "date")
    in_range = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    clicks = stats.where(in_range).groupBy("site_id", "date").agg(F.sum("clicks").alias("clicks"))
    asked = positive_requests(requests, start, end).groupBy("site_id", "date").agg(
        F.sum("requests").alias("total_requests"))
    visitors = daily_site_visitors(responses, start, end).select("domain", "date", "visitors")
    known = revenue.where(F.col("date") <= F.lit(end).cast("date"))
    last_revenue = latest_day_up_to(alert, known, "last_revenue_date")
    rows = alert.join(clicks, ["site_id", "date"], "left").join(asked, ["site_id", "date"], "left").join(
        last_revenue, ["site_id", "date"], "left").join(visitors, ["domain", "date"], "left")
    rows = rows.withColumn("total_requests", F.coalesce("total_requests", F.lit(0).cast("bigint")))
    lost_at = (
        F.when(F.col("revenue") > 0, "yield")
        .when(F.col("total_requests") > 0, "revenue")
        .when(F.col("visitors") > 0, "requests")
        .when((F.col("visitors") == 0) & (F.col("clicks") > 0), "visitors")
        .otherwise("unknown")
    )
    return rows.select(F.col("date").alias("report_date"), "site_id", "domain", "cost", "clicks", "visitors",
                       "total_requests", "revenue", "last_revenue_date", lost_at.alias("lost_at"))


def site_outages(costs: DataFrame, revenue: DataFrame, requests: DataFrame, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Unbroken runs of a live site's days without revenue rows, or without ad requests, with their cost.

    A site is live from its first to its last day with rows in any of the three
    tables.  ``ongoing`` marks runs that reach the latest day of all tables.
    Each table shrinks to one row per site and day before they meet.
    """
    keys = ["site_id", "date"]
    cost_rows = costs.withColumn("date", local_date("timestamp", tz))
    spent = latest_cost(cost_snapshot_totals(cost_rows))
    earned = revenue.select(*keys).distinct().withColumn("revenue", F.lit(True))
    asked = requests.groupBy(*keys).agg(F.coalesce(F.max(F.col("requests") > 0), F.lit(False)).alias("requests"))
    seen = spent.join(earned, keys, "full_outer").join(asked, keys, "full_outer").where(F.col("date").isNotNull())
    latest = seen.agg(F.max("date"))
    live = seen.where("site_id != 0").groupBy("site_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = live.select("site_id", F.explode(F.sequence("first", "last")).alias("date"))
    missing = days.join(seen, keys, "left").select(
        *keys, "cost",
        F.explode(F.array_compact(F.array(
            F.when(F.col("revenue").isNull(), F.lit("revenue")),
            F.when(~F.coalesce("requests", F.lit(False)), F.lit("requests"))))).alias("missing"))
    # Within a run the date and its rank rise together, so their difference names the run.
    order = Window.partitionBy("site_id", "missing").orderBy("date")
    runs = missing.withColumn("_run", F.date_sub("date", F.row_number().over(order))).groupBy(
        "site_id", "missing", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("n_days"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))
    return runs.select("site_id", "missing", "start_date", "end_date", "n_days", "cost",
                       (F.col("end_date") == latest.scalar()).alias("ongoing"))
