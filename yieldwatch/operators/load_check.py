"""Is each fact table loaded completely, and only once?

A missing revenue load would put every spending site into the alert, and a doubled one
would hide it, so the daily reports are worth running only on complete days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.columns import local_date

# Days before a day that tell its usual number of sites, and the share of them below which it is partial.
USUAL_DAYS = 7
PARTIAL_BELOW = 0.75


def _fingerprint(columns: list[str], seed: int) -> Column:
    # A hash passes over nulls, so each column also says whether it is one.
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def rows_by_day(rows: DataFrame) -> DataFrame:
    """Per ``date``: rows, rows that repeat another one, and distinct sites.

    Rows are told apart by two 64-bit hashes over all columns, so that only these, the date and the site are shuffled.
    """
    columns = rows.columns
    distinct = rows.where(F.col("date").isNotNull()).groupBy(
        "date", "site_id", _fingerprint(columns, 1).alias("a"), _fingerprint(columns, 2).alias("b")).agg(F.count("*").alias("n"))
    sites = distinct.groupBy("date", "site_id").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    return sites.groupBy("date").agg(
        F.sum("n").alias("n_rows"), (F.sum("n") - F.sum("kinds")).alias("repeated_rows"), F.count("site_id").alias("n_sites"))


def fact_load_check(costs: DataFrame, revenue: DataFrame, requests: DataFrame, stats: DataFrame,
                    start: dt.date | None = None, end: dt.date | None = None, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """One row per fact table and day: its rows, repeats and sites, and whether the day is complete.

    ``partial`` days have clearly fewer sites than the median of the week before; days without
    rows are ``missing``.  Without bounds the range spans the days of all tables.
    """
    tables = {"revenue_snapshots": revenue, "cost_snapshots": costs.withColumn("date", local_date("timestamp", tz)),
              "request_counts": requests, "campaign_stats": stats}
    counted = None
    for name, rows in tables.items():
        if start:
            rows = rows.where(F.col("date") >= F.lit(start - dt.timedelta(days=USUAL_DAYS)))
        if end:
            rows = rows.where(F.col("date") <= F.lit(end))
        days = rows_by_day(rows).select(F.lit(name).alias("table_name"), "*")
        counted = days if counted is None else counted.union(days)
    bounds = counted.agg(F.coalesce(F.lit(start).cast("date"), F.min("date")).alias("first"),
                         F.coalesce(F.lit(end).cast("date"), F.max("date")).alias("last"))
    names = F.explode(F.array(*map(F.lit, tables))).alias("table_name")
    # A week more at the front, whose rows tell what is usual.
    grid = bounds.where("first is not null").select(
        "first", F.explode(F.sequence(F.date_sub("first", USUAL_DAYS), "last")).alias("date")).select("*", names)
    before = Window.partitionBy("table_name").orderBy(F.unix_date("date")).rangeBetween(-USUAL_DAYS, -1)
    rows = grid.join(counted, ["table_name", "date"], "left").withColumn("usual_sites", F.percentile("n_sites", F.lit(0.5)).over(before))
    status = F.when(F.col("n_rows").isNull(), "missing").when(
        F.col("n_sites") < PARTIAL_BELOW * F.col("usual_sites"), "partial").otherwise("complete")
    return rows.where(F.col("date") >= F.col("first")).select(
        "table_name", "date", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_rows", "repeated_rows", "n_sites")],
        "usual_sites", status.alias("status"))
