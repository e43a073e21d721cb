"""Daily report runs: compute, write the report files and their side outputs.

Each ``run_*`` function writes under ``out_dir`` and returns the paths it
wrote.  Reports are named by day (``<name>_YYYYMMDD``) and rewritten on a
rerun; a report that must not exist when empty then leaves no file of an earlier run either.  The daily detail
a report and its summaries share is persisted once, so the raw rows are
scanned a single time.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from yieldwatch import config
from yieldwatch.operators import alerts, requests, traffic, visitors
from yieldwatch.session import ensure_checkpoint_dir, run_dir
from yieldwatch.sinks.reports import clear_output, read_csv, write_csv, write_csv_partitions, write_report_set
from yieldwatch.sources import registry, tables
from yieldwatch.sources.ingest import write_partitioned
from yieldwatch.sources.tables import read_if_stored

log = logging.getLogger(__name__)

ALERT_ROWS = StructType([
    StructField("site_id", LongType()),
    StructField("domain", StringType()),
    StructField("cost", DoubleType()),
    StructField("revenue", DoubleType()),
])


def run_low_revenue_alert(spark: SparkSession, tables_dir: str, out_dir: str,
                          day: dt.date = config.DEFAULT_REPORT_DAY, mentions: list[str] | None = None,
                          report_name: str = config.ALERT_REPORT_NAME, **params) -> dict:
    """Write the day's alert CSV (header-only when empty) and, if any site matched, its digest.

    The CSV lives in a folder of its own per report day, so rerunning a day
    replaces that day only.  The digest is built from the persisted list, as
    the message that is sent outside this job.
    """
    alert = alerts.low_revenue_alert(tables.cost_snapshots(spark, tables_dir),
                                     tables.revenue_snapshots(spark, tables_dir), day, **params)
    day_dir = os.path.join(out_dir, f"report_date={day:%Y-%m-%d}")
    csv_path = write_csv(alert, os.path.join(day_dir, report_name))
    stored = read_csv(spark, csv_path, ALERT_ROWS)
    digest = alerts.alert_digest(stored, day, params.get("max_revenue", config.MAX_REVENUE), mentions, report_name)
    digest_path = os.path.join(day_dir, "digest")
    if digest.isEmpty():
        clear_output(spark, digest_path)
        digest_path = None
    else:
        digest.select("payload").write.mode("overwrite").text(digest_path)
    return {"alert": csv_path, "digest": digest_path}


def run_alert_backfill(spark: SparkSession, tables_dir: str, out_dir: str, start: dt.date, end: dt.date,
                       resume: bool = True, **params) -> dict:
    """Write the alert of every local day of a range, one partition per report day.

    Finished days are recorded in ``_days`` (with their row count, zero
    included); with ``resume`` a restart computes only the days not yet
    recorded.  Rerunning a day overwrites only its partition.
    """
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    done_path = os.path.join(out_dir, "_days")
    if resume:
        done = read_if_stored(spark, done_path)
        finished = set() if done is None else {r.report_date for r in done.select("report_date").collect()}
        days = [d for d in days if d not in finished]
    if not days:
        return {"alert": os.path.join(out_dir, "alert"), "days": []}
    rows = alerts.alert_backfill(tables.cost_snapshots(spark, tables_dir),
                                 tables.revenue_snapshots(spark, tables_dir), min(days), max(days), **params)
    rows = rows.where(F.col("report_date").isin(days))
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    write_partitioned(rows, os.path.join(out_dir, "alert"), "report_date")
    counts = rows.groupBy("report_date").count()
    marks = spark.createDataFrame([(d,) for d in days], "report_date date").join(counts, "report_date", "left")
    marks = marks.select("report_date", F.coalesce(F.col("count"), F.lit(0)).alias("n_rows"))
    # A day that now has no alert rows still replaces its earlier partition, with an empty one.
    empty_days = [r.report_date for r in marks.where(F.col("n_rows") == 0).collect()]
    empty = spark.createDataFrame([], rows.drop("report_date").schema)
    for day in empty_days:
        empty.write.mode("overwrite").parquet(os.path.join(out_dir, "alert", f"report_date={day:%Y-%m-%d}"))
    write_partitioned(marks, done_path, "report_date")
    return {"alert": os.path.join(out_dir, "alert"), "days": days}


def run_all_sites_report(spark: SparkSession, tables_dir: str, out_dir: str, start: dt.date,
                         end: dt.date) -> dict:
    """Daily request detail of all sites as ``all_sites_requests_YYYYMMDD``, with its summaries."""
    daily = requests.requests_by_day(tables.request_counts(spark, tables_dir), start, end).persist()
    try:
        pairs = requests.pairs_from_daily(daily)
        return write_report_set(daily, out_dir, "all_sites_requests", end, requests.report_order(), {
            "summary": requests.request_summary(pairs),
            "top_pairs": requests.top_request_pairs(pairs),
            "bands": requests.request_bands(pairs),
            "extremes": requests.request_extremes(daily),
        })
    finally:
        daily.unpersist()


def run_top_sites_report(spark: SparkSession, tables_dir: str, out_dir: str, start: dt.date,
                         end: dt.date, k: int = config.TOP_K) -> dict:
    """Detail of the sites behind the top pairs as ``top10_sites_requests_YYYYMMDD``."""
    detail = requests.top_sites_detail(tables.request_counts(spark, tables_dir), start, end, k).persist()
    try:
        totals = detail.groupBy("site_id").agg(
            F.min_by("domain", F.struct((-F.col("total_requests")).alias("a"), F.col("domain").isNull().alias("b"),
                                        F.col("domain").alias("c"))).alias("domain"),
            F.sum("total_requests").alias("total_requests"),
        )
        return write_report_set(detail, out_dir, "top10_sites_requests", end, requests.report_order(), {
            "site_totals": totals,
            "summary": requests.request_summary(requests.pairs_from_daily(detail)),
        })
    finally:
        detail.unpersist()


def _busiest_sites(detail: DataFrame) -> DataFrame:
    per_site = detail.groupBy("site_id").agg(F.sum("total_requests").alias("total_requests"))
    return per_site.orderBy(F.col("total_requests").desc(), F.col("site_id")).limit(config.TOP_K)


def run_selected_sites_report(spark: SparkSession, tables_dir: str, out_dir: str, start: dt.date,
                              end: dt.date, selection="all") -> dict:
    """Detail of the sites chosen by ranking position as ``selected_sites_requests_YYYYMMDD``."""
    detail = requests.selected_sites_detail(tables.request_counts(spark, tables_dir), start, end, selection)
    detail = detail.persist()
    try:
        return write_report_set(detail, out_dir, "selected_sites_requests", end, requests.report_order(), {
            "summary": requests.request_summary(requests.pairs_from_daily(detail)),
            "top_sites": _busiest_sites(detail),
        })
    finally:
        detail.unpersist()


def run_visitors_report(spark: SparkSession, tables_dir: str, out_dir: str,
                        day: dt.date = config.DEFAULT_REPORT_DAY) -> dict:
    """Visitors of every registered site as ``site_visitors_YYYYMMDD`` (no ``fetch_ok``)."""
    report = visitors.visitors_report(tables.registry_pages(spark, tables_dir), tables.visitor_responses(spark, tables_dir), day).persist()
    try:
        return write_report_set(report.select("domain", "date", "visitors"), out_dir, "site_visitors", day,
                            [F.col("visitors").desc(), F.col("domain")], {
            "summary": visitors.visitor_summary(report),
            "top_sites": visitors.top_visitor_sites(report),
            "bands": visitors.visitor_bands(report),
        })
    finally:
        report.unpersist()


def run_traffic_report(spark: SparkSession, tables_dir: str, out_dir: str, start: dt.date, end: dt.date,
                       selection=None) -> dict:
    """Requests against visitors as ``requests_vs_visitors[_selected]_YYYYMMDD``, with summaries.

    Only stored responses are read; nothing is fetched.  With a
    ``selection`` of registry positions, visitors are filled for those sites
    only.
    """
    req = tables.request_counts(spark, tables_dir)
    sites = registry.site_registry(tables.registry_pages(spark, tables_dir))
    responses = tables.visitor_responses(spark, tables_dir)
    if selection is None:
        report, prefix = traffic.traffic_report(req, sites, responses, start, end), "requests_vs_visitors"
    else:
        report = traffic.selected_traffic_report(req, sites, responses, start, end, selection)
        prefix = "requests_vs_visitors_selected"
    report = report.persist()
    try:
        return write_report_set(report, out_dir, prefix, end, [F.col("site_id"), F.col("date"), F.col("domain")],
                            {"summary": traffic.traffic_summary(report), "top_sites": _busiest_sites(report)})
    finally:
        report.unpersist()


def _write_days(rows: DataFrame, path: str, days: list[dt.date], order: list, header_if_empty: bool) -> dict[dt.date, int]:
    """Write rows as one CSV folder per ``report_date``, replacing those of ``days``; returns the rows of each day.

    All days with rows are written by one job.
    """
    spark, names = rows.sparkSession, [c for c in rows.columns if c != "report_date"]
    rows = rows.where(F.col("report_date").isin(days)).persist()
    try:
        counts = {r[0]: r[1] for r in rows.groupBy("report_date").count().collect()}
        if counts:
            write_csv_partitions(rows.orderBy("report_date", *order), path)
        empty = [d for d in days if d not in counts]
        if empty and header_if_empty:
            # A file gets its header with its first row, so here the header is the row.
            headers = spark.createDataFrame([(d, *names) for d in empty],
                                            ", ".join(["report_date date", *(f"`{c}` string" for c in names)]))
            write_csv_partitions(headers, path, header=False)
        elif empty:
            for day in empty:
                clear_output(spark, os.path.join(path, f"report_date={day:%Y-%m-%d}"))
        return {d: counts.get(d, 0) for d in days}
    finally:
        rows.unpersist()


def daily_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Write the four daily reports of every day of a range in one run, and list them with their rows.

    Each report is one CSV folder per day, ``<report>/report_date=YYYY-MM-DD``.  A rerun replaces
    the days it covers and no others; a day without rows keeps a header-only alert and no file
    of the other reports.  Without a range every date of the ad requests is reported.

    The alert and the request report come first, and a visitor table that can't be read stops only
    the reports that need it: their rows then have no count and aren't ``written``, and their
    earlier files stay.
    """
    out_dir = out_dir or run_dir(spark, "daily_report_run")
    req = tables.request_counts(spark, tables_dir)
    if start is None or end is None:
        dated = req.where(F.col("date") >= F.lit(start)) if start else req.where(F.col("date") <= F.lit(end)) if end else req
        days = sorted(r[0] for r in dated.select("date").distinct().collect())
    else:
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    listed = "report_date date, report string, n_rows bigint, written boolean"
    if not days:
        return spark.createDataFrame([], listed)
    first, last = days[0], days[-1]

    def pages():
        return tables.registry_pages(spark, tables_dir)

    def responses():
        return tables.visitor_responses(spark, tables_dir)

    reports = {
        "low_revenue_alert": (lambda: alerts.alert_backfill(
            tables.cost_snapshots(spark, tables_dir), tables.revenue_snapshots(spark, tables_dir), first, last),
            ["revenue", F.desc("cost"), "site_id"]),
        "all_sites_report": (lambda: requests.requests_by_day(req, first, last), requests.report_order()),
        "visitors_report": (lambda: visitors.visitors_report_by_day(pages(), responses(), first, last),
                            [F.desc("visitors"), "domain"]),
        "traffic_report": (lambda: traffic.traffic_report(req, pages(), responses(), first, last),
                           ["site_id", "domain"]),
    }
    rows = []
    for name, (report, order) in reports.items():
        header_if_empty = name == "low_revenue_alert"
        try:
            found = report()
            if "report_date" not in found.columns:
                found = found.withColumn("report_date", F.col("date"))
            counts = _write_days(found, os.path.join(out_dir, name), days, order, header_if_empty)
        except (PySparkException, Py4JJavaError, ValueError) as error:
            if name not in ("visitors_report", "traffic_report"):
                raise
            log.warning("%s not written: %s", name, error)
            counts = dict.fromkeys(days)
        rows += [(d, name, n, n is not None and (n > 0 or header_if_empty)) for d, n in counts.items()]
    return spark.createDataFrame(rows, listed)
