"""The low-revenue alert: sites that cost money on a day and earned almost nothing.

For a local report day D a site is listed when the cost of its latest cost
snapshot of D is positive and the revenue of its latest revenue snapshot dated
D is at most a threshold.  A site with cost but no revenue rows earns 0.  The
domain shown is the one the latest revenue snapshot reports, else the newest
domain of a lookback window of stored dates ending on D, else ``'unknown'``.

All figures are computed for a range of report days at once, keyed by
``(site_id, date)``, so the daily alert, a backfill, the day-over-day changes
and the chronic-site report share one plan shape: one scan per table, two
small per-day aggregates (cost, and revenue with its fallback domain) and
one equi-join on the key both are already partitioned by, with no shuffle of
raw rows beyond the map-side-combined snapshot totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.columns import round_half_even
from yieldwatch.operators.snapshots import (
    cost_rows_for_local_days,
    cost_snapshot_totals,
    latest_cost,
    revenue_rows_for_days,
    revenue_snapshot_totals,
)


def revenue_by_report_day(revenue_totals: DataFrame, start: dt.date | None, end: dt.date | None,
                          lookback_days: int, divisor: float = config.REVENUE_DIVISOR) -> DataFrame:
    """Per ``(site_id, date)``: latest-snapshot revenue and domain, and the lookback's newest domain.

    One aggregation gives both.  Each snapshot total serves the report days
    whose lookback window holds its date; rows of the report day itself decide
    the day's snapshot (other rows get a null ordering, which ``max_by``
    ignores), and every row with a domain competes for the newest domain.
    """
    served = revenue_totals.select(
        "site_id",
        F.col("date").alias("stored_date"),
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), lookback_days - 1))).alias("date"),
        "instant",
        "revenue_micros",
        "domain",
    )
    if start is not None and end is not None:
        served = served.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    own_day = F.col("stored_date") == F.col("date")
    per_day = served.groupBy("site_id", "date").agg(
        F.max_by(F.struct("revenue_micros", "domain"), F.when(own_day, F.col("instant"))).alias("day"),
        F.max_by(F.col("domain"), F.when(F.col("domain").isNotNull(), F.struct("instant", "domain")))
        .alias("recent_domain"),
    )
    return per_day.select(
        "site_id",
        "date",
        (F.col("day.revenue_micros") / F.lit(divisor)).alias("revenue"),
        F.col("day.domain").alias("day_domain"),
        "recent_domain",
    )


def figures_from_totals(cost_totals: DataFrame, revenue_totals: DataFrame, start: dt.date | None,
                        end: dt.date | None, lookback_days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Per ``(site_id, date)``: positive latest cost, latest revenue and resolved domain.

    ``cost_totals`` and ``revenue_totals`` are snapshot totals keyed by
    ``(site_id, date, instant)``; the report days are the cost days in
    ``start..end`` (all of them without bounds).  Both sides are aggregated
    per ``(site_id, date)`` before the join, which therefore needs no further
    shuffle.
    """
    if lookback_days < 1:
        raise ValueError("lookback_days must be at least 1")
    cost = latest_cost(cost_totals).where(F.col("cost") > 0)
    if start is not None and end is not None:
        cost = cost.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    revenue = revenue_by_report_day(revenue_totals, start, end, lookback_days)
    joined = cost.join(revenue, ["site_id", "date"], "left")
    return joined.select(
        "site_id",
        "date",
        F.coalesce(F.col("day_domain"), F.col("recent_domain"), F.lit("unknown")).alias("domain"),
        "cost",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )


def cost_with_revenue_by_day(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                             lookback_days: int = config.LOOKBACK_DAYS,
                             tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Per ``(site_id, date)`` of ``start..end``: positive latest cost, revenue and domain.

    Unrounded and before any threshold; site 0 is included.
    """
    cost_totals = cost_snapshot_totals(cost_rows_for_local_days(costs, start, end, tz))
    first = start - dt.timedelta(days=lookback_days - 1)
    revenue_totals = revenue_snapshot_totals(revenue_rows_for_days(revenue, first, end))
    return figures_from_totals(cost_totals, revenue_totals, start, end, lookback_days)


def apply_alert_rule(figures: DataFrame, max_revenue: float = config.MAX_REVENUE,
                     exclude_site_zero: bool = config.EXCLUDE_SITE_ZERO) -> DataFrame:
    """Keep rows with positive cost and revenue at most ``max_revenue``; maybe drop site 0."""
    cond = (F.col("cost") > 0) & (F.col("revenue") <= F.lit(max_revenue))
    if exclude_site_zero:
        cond = cond & (F.col("site_id") != 0)
    return figures.where(cond)


def round_money(rows: DataFrame) -> DataFrame:
    """Cost to 2 decimals and revenue to 6, ties to even; applied after filtering."""
    return rows.withColumn("cost", round_half_even("cost", 2)).withColumn(
        "revenue", round_half_even("revenue", 6)
    )


def alert_order(rows: DataFrame) -> DataFrame:
    """Lowest revenue first, then highest cost, then site id."""
    return rows.orderBy(F.col("revenue").asc(), F.col("cost").desc(), F.col("site_id").asc())


def alert_by_day(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                 lookback_days: int = config.LOOKBACK_DAYS, max_revenue: float = config.MAX_REVENUE,
                 exclude_site_zero: bool = config.EXCLUDE_SITE_ZERO,
                 tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Unrounded alert rows ``(site_id, date, domain, cost, revenue)`` for every day of a range."""
    figures = cost_with_revenue_by_day(costs, revenue, start, end, lookback_days, tz)
    return apply_alert_rule(figures, max_revenue, exclude_site_zero)


def cost_with_revenue(costs: DataFrame, revenue: DataFrame, day: dt.date,
                      lookback_days: int = config.LOOKBACK_DAYS,
                      tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Every site with positive latest cost on ``day``, with revenue and domain, unfiltered."""
    return cost_with_revenue_by_day(costs, revenue, day, day, lookback_days, tz).drop("date")


def low_revenue_alert(costs: DataFrame, revenue: DataFrame, day: dt.date,
                      lookback_days: int = config.LOOKBACK_DAYS, max_revenue: float = config.MAX_REVENUE,
                      exclude_site_zero: bool = config.EXCLUDE_SITE_ZERO,
                      tz: str = config.BUSINESS_TZ) -> DataFrame:
    """The alert list of one report day, rounded and in alert order."""
    rows = alert_by_day(costs, revenue, day, day, lookback_days, max_revenue, exclude_site_zero, tz)
    return alert_order(round_money(rows).select("site_id", "domain", "cost", "revenue"))


def alert_backfill(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                   lookback_days: int = config.LOOKBACK_DAYS, max_revenue: float = config.MAX_REVENUE,
                   exclude_site_zero: bool = config.EXCLUDE_SITE_ZERO,
                   tz: str = config.BUSINESS_TZ) -> DataFrame:
    """The alert of every local day of ``start..end``, with its ``report_date``."""
    rows = alert_by_day(costs, revenue, start, end, lookback_days, max_revenue, exclude_site_zero, tz)
    return round_money(rows).select(
        F.col("date").alias("report_date"), "site_id", "domain", "cost", "revenue"
    )


def alert_changes(costs: DataFrame, revenue: DataFrame, day: dt.date,
                  lookback_days: int = config.LOOKBACK_DAYS, max_revenue: float = config.MAX_REVENUE,
                  exclude_site_zero: bool = config.EXCLUDE_SITE_ZERO,
                  tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Sites that are new, still listed or resolved on ``day`` against the day before."""
    before = day - dt.timedelta(days=1)
    rows = round_money(alert_by_day(costs, revenue, before, day, lookback_days, max_revenue,
                                    exclude_site_zero, tz))
    today = F.col("date") == F.lit(day).cast("date")
    per_site = rows.groupBy("site_id").agg(
        F.max(today.cast("int")).alias("on_day"),
        F.max((~today).cast("int")).alias("on_before"),
        F.max(F.when(today, F.col("cost"))).alias("cost"),
        F.max(F.when(today, F.col("revenue"))).alias("revenue"),
    )
    status = (
        F.when((F.col("on_day") == 1) & (F.col("on_before") == 1), F.lit("ongoing"))
        .when(F.col("on_day") == 1, F.lit("new"))
        .otherwise(F.lit("resolved"))
    )
    return per_site.select("site_id", status.alias("status"), "cost", "revenue")


def chronic_low_revenue_sites(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                              min_days: int = config.CHRONIC_MIN_DAYS,
                              lookback_days: int = config.LOOKBACK_DAYS,
                              max_revenue: float = config.MAX_REVENUE,
                              exclude_site_zero: bool = config.EXCLUDE_SITE_ZERO,
                              tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Sites listed by the alert on at least ``min_days`` days of a range."""
    rows = alert_by_day(costs, revenue, start, end, lookback_days, max_revenue, exclude_site_zero, tz)
    per_site = rows.groupBy("site_id").agg(
        F.count("*").alias("alert_days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.sum("cost").alias("total_cost"),
        F.sum("revenue").alias("total_revenue"),
    )
    return per_site.where(F.col("alert_days") >= min_days).select(
        "site_id",
        "alert_days",
        "first_day",
        "last_day",
        round_half_even("total_cost", 2).alias("total_cost"),
        round_half_even("total_revenue", 6).alias("total_revenue"),
    )


def entry_type(alert: DataFrame) -> str:
    """Type of one digest sample entry: sort keys, then the row itself."""
    fields = {f.name: f.dataType.simpleString() for f in alert.schema.fields}
    row = ",".join(f"{c}:{fields[c]}" for c in ("site_id", "domain", "cost", "revenue"))
    return (f"struct<k_revenue:{fields['revenue']},k_cost:{fields['cost']},"
            f"k_site:{fields['site_id']},row:struct<{row}>>")


def alert_digest(alert: DataFrame, day: dt.date, max_revenue: float = config.MAX_REVENUE,
                 mentions: list[str] | None = None, report_name: str = config.ALERT_REPORT_NAME,
                 sample_size: int = config.DIGEST_SAMPLE) -> DataFrame:
    """One message row summarising a day's alert; no row when the alert is empty.

    ``alert`` holds rounded alert rows.  The sample keeps the first
    ``sample_size`` rows in alert order.  One global aggregation counts every
    alert row (combined per partition) and collects only the head's rows, so
    the single task that builds the array sees at most ``sample_size``
    entries, whatever the size of the alert.
    """
    mentions = list(mentions or [])
    order = [F.col("revenue").asc(), F.col("cost").desc(), F.col("site_id").asc()]
    entry = F.struct(
        F.col("revenue").alias("k_revenue"),
        (-F.col("cost")).alias("k_cost"),
        F.col("site_id").alias("k_site"),
        F.struct("site_id", "domain", "cost", "revenue").alias("row"),
    )
    # Every alert row is counted; only the head's rows carry an entry to collect.
    counted = alert.select(F.lit(1).alias("counted"), F.lit(None).cast(entry_type(alert)).alias("entry"))
    head = alert.orderBy(*order).limit(sample_size).select(F.lit(0).alias("counted"), entry.alias("entry"))
    summary = counted.unionByName(head).agg(
        F.sum("counted").alias("n_sites"),
        F.sort_array(F.collect_list("entry")).alias("entries"),
    )
    mention_col = F.array(*[F.lit(m) for m in mentions]).cast("array<string>")
    digest = summary.where(F.col("n_sites") > 0).select(
        F.lit(day).cast("date").alias("report_date"),
        F.col("n_sites").cast("bigint").alias("n_sites"),
        F.lit(float(max_revenue)).alias("max_revenue"),
        F.transform("entries", lambda e: e["row"]).alias("sample"),
        mention_col.alias("mentions"),
        F.lit(report_name).alias("report_name"),
    )
    return digest.withColumn(
        "payload",
        F.to_json(F.struct("report_date", "n_sites", "max_revenue", "sample", "mentions", "report_name")),
    )
