"""Snapshot tables: a day's figure is the total at the latest snapshot.

Revenue and cost arrive as repeated snapshots, each a running total for the
day.  Only the last snapshot of a day counts; summing every snapshot
overcounts.  A snapshot's instant is its timestamp cut to whole seconds, and all
rows of a site at that instant (ad units, domains, campaigns) belong to it.

Totals are built in two aggregations.  The first groups rows by
``(site_id, day, instant)`` and is combined on the map side, so a site with a
large share of all rows shrinks to one row per snapshot before any shuffle.
The second picks the latest instant per ``(site_id, day)`` among those few
rows with ``max_by``.  The same operators work for one day and for a range of
days, because the day is always part of the grouping key.

Revenue belongs to its stored ``date``.  Cost belongs to the local calendar day
of its timestamp in the business zone; its scan is bounded by the two local
midnights as absolute instants, which Parquet receives as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.columns import local_date, local_day_bounds, snapshot_instant


def _day(value) -> F.Column:
    return F.lit(value).cast("date")


def revenue_rows_for_days(revenue: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue rows whose stored date lies in ``start..end``."""
    return revenue.where(F.col("date").between(_day(start), _day(end)))


def cost_rows_for_local_days(costs: DataFrame, start: dt.date, end: dt.date,
                             tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Cost rows on the local days ``start..end``, with that day as ``date``."""
    lo, hi = local_day_bounds(start, end, tz)
    bounded = costs.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    return bounded.withColumn("date", local_date("timestamp", tz))


def latest_per_key(rows: DataFrame, keys: list[str], ts: str = "timestamp") -> DataFrame:
    """Every row at its key's greatest instant, ties and repeated rows included.

    ``rank() == 1`` plans as a window group limit, which Spark also applies to
    each map partition before the shuffle, so only rows that can still be the
    latest are moved.
    """
    instant = snapshot_instant(ts)
    window = Window.partitionBy(*keys).orderBy(instant.desc())
    return (
        rows.where(F.col(ts).isNotNull())
        .withColumn("_rank", F.rank().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def revenue_snapshot_totals(revenue_rows: DataFrame) -> DataFrame:
    """One row per ``(site_id, date, instant)``: summed micros and the greatest domain.

    ``revenue_micros`` is null when every row of the snapshot is null; ``domain``
    is the greatest non-null domain by code-point order, an empty string being
    a value.
    """
    # Per domain first: a greatest text would make Spark sort the raw rows, sums alone are hashed.
    per_domain = revenue_rows.groupBy(
        "site_id", "date", snapshot_instant("timestamp").alias("instant"), "domain"
    ).agg(F.sum("revenue_micros").alias("revenue_micros"))
    return per_domain.groupBy("site_id", "date", "instant").agg(
        F.sum("revenue_micros").alias("revenue_micros"),
        F.max("domain").alias("domain"),
    )


def cost_snapshot_totals(cost_rows: DataFrame) -> DataFrame:
    """One row per ``(site_id, date, instant)`` with the summed cost of all campaigns."""
    return cost_rows.groupBy(
        "site_id", "date", snapshot_instant("timestamp").alias("instant")
    ).agg(F.sum("cost").alias("cost"))


def latest_revenue(totals: DataFrame, divisor: float = config.REVENUE_DIVISOR) -> DataFrame:
    """Per ``(site_id, date)``: revenue and domain of the latest snapshot."""
    latest = totals.groupBy("site_id", "date").agg(
        F.max_by(F.struct("instant", "revenue_micros", "domain"), "instant").alias("s")
    )
    return latest.select(
        "site_id",
        "date",
        F.col("s.instant").alias("instant"),
        (F.col("s.revenue_micros") / F.lit(divisor)).alias("revenue"),
        F.col("s.domain").alias("domain"),
    )


def latest_cost(totals: DataFrame, divisor: float = config.COST_DIVISOR) -> DataFrame:
    """Per ``(site_id, date)``: cost of the latest snapshot."""
    latest = totals.groupBy("site_id", "date").agg(
        F.max_by(F.col("cost"), F.col("instant")).alias("cost")
    )
    return latest.select("site_id", "date", (F.col("cost") / F.lit(divisor)).alias("cost"))


def newest_domain(totals: DataFrame, start: dt.date | None, end: dt.date | None,
                  lookback_days: int) -> DataFrame:
    """Per ``(site_id, date)`` of ``start..end``: the newest domain of the lookback window.

    The window of report day D is the stored dates ``D-n+1..D``.  A snapshot
    row serves every report day whose window holds its date; the newest
    instant with a non-null domain wins, ties going to the greatest domain.
    Without ``start`` and ``end`` every report day is kept.
    """
    if lookback_days < 1:
        raise ValueError("lookback_days must be at least 1")
    served = totals.where(F.col("domain").isNotNull()).select(
        "site_id",
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), lookback_days - 1))).alias("date"),
        "instant",
        "domain",
    )
    if start is not None and end is not None:
        served = served.where(F.col("date").between(_day(start), _day(end)))
    return served.groupBy("site_id", "date").agg(
        F.max_by(F.col("domain"), F.struct("instant", "domain")).alias("recent_domain")
    )


# --- single-day operators -------------------------------------------------------

def latest_snapshot_rows(revenue: DataFrame, day: dt.date) -> DataFrame:
    """Every revenue row of ``day`` that belongs to its site's latest snapshot.

    The latest instant per site is one small aggregate, combined on the map
    side, and a plain semi join keeps the rows that match it: adaptive execution broadcasts the
    aggregate where it is small and splits a site that holds many rows.
    """
    rows = revenue.where(F.col("date") == _day(day))
    latest = rows.groupBy("site_id").agg(F.max(snapshot_instant("timestamp")).alias("_instant"))
    keyed = rows.withColumn("_instant", snapshot_instant("timestamp"))
    return keyed.join(latest, ["site_id", "_instant"], "left_semi").select(revenue.columns)


def latest_timestamp(revenue: DataFrame, day: dt.date) -> DataFrame:
    """Instant of each site's last revenue snapshot dated ``day``."""
    rows = revenue.where(F.col("date") == _day(day))
    return rows.groupBy("site_id").agg(F.max(snapshot_instant("timestamp")).alias("latest_ts"))


def snapshot_revenue(revenue: DataFrame, day: dt.date,
                     divisor: float = config.REVENUE_DIVISOR) -> DataFrame:
    """Each site's revenue and reported domain on ``day``, from its latest snapshot."""
    totals = revenue_snapshot_totals(revenue_rows_for_days(revenue, day, day))
    return latest_revenue(totals, divisor).select("site_id", "domain", "revenue")


def snapshot_cost(costs: DataFrame, day: dt.date, tz: str = config.BUSINESS_TZ,
                  divisor: float = config.COST_DIVISOR) -> DataFrame:
    """Each site's positive cost on local ``day``, from its latest snapshot."""
    totals = cost_snapshot_totals(cost_rows_for_local_days(costs, day, day, tz))
    return latest_cost(totals, divisor).where(F.col("cost") > 0).select("site_id", "cost")


def recent_domain(revenue: DataFrame, day: dt.date,
                  lookback_days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Newest non-null domain of each site in the lookback window ending on ``day``."""
    first = day - dt.timedelta(days=lookback_days - 1)
    totals = revenue_snapshot_totals(revenue_rows_for_days(revenue, first, day))
    return newest_domain(totals, day, day, lookback_days).select(
        "site_id", F.col("recent_domain").alias("domain")
    )
