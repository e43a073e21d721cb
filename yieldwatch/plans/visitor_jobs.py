"""Jobs over the site list and the stored analytics stats responses."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.operators import domain_matching, traffic, visitors
from yieldwatch.session import run_dir
from yieldwatch.sinks.visitors_table import upsert_site_visitors
from yieldwatch.sources import fetch, registry, tables

DAY = config.DEFAULT_REPORT_DAY
START = config.DEFAULT_START
END = config.DEFAULT_END


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.site_registry(tables.registry_pages(spark, tables_dir))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.registry_pages(spark, tables_dir)


def site_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site list as ``(position, domain)`` rows."""
    return _registry(spark, tables_dir)


def visitor_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bucket of every successful stats response."""
    return visitors.visitor_series(tables.visitor_responses(spark, tables_dir))


def visitors_for_day(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    """Visitors of each fetched domain on ``day`` from the exact-date bucket."""
    return visitors.visitors_for_day(tables.visitor_responses(spark, tables_dir), day)


def visitors_for_period(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_PERIOD_START,
                        end: dt.date = config.DEFAULT_PERIOD_END) -> DataFrame:
    """Visitors of each fetched domain summed over the range's buckets."""
    return visitors.visitors_for_period(tables.visitor_responses(spark, tables_dir), start, end)


def visitors_report(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    """Every registered domain with its visitors of ``day``."""
    return visitors.visitors_report(_pages(spark, tables_dir), tables.visitor_responses(spark, tables_dir), day)


def visitor_summary(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    """One-row summary of the day's visitors report."""
    return visitors.visitor_summary(visitors_report(spark, tables_dir, day))


def visitor_bands(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    """Registered sites per closed visitor band on ``day``."""
    return visitors.visitor_bands(visitors_report(spark, tables_dir, day))


def visitor_bands_by_day(spark: SparkSession, tables_dir: str, start: dt.date = START,
                         end: dt.date = END) -> DataFrame:
    """Registered sites per closed visitor band for every day of the range."""
    report = visitors.visitors_report_by_day(_pages(spark, tables_dir),
                                             tables.visitor_responses(spark, tables_dir), start, end)
    return visitors.visitor_bands_by_day(report, start, end)


def top_visitor_sites(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    """The ten registered domains with the most visitors on ``day``."""
    return visitors.top_visitor_sites(visitors_report(spark, tables_dir, day))


def failed_visitor_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch keys whose newest attempt failed."""
    return visitors.failed_visitor_fetches(tables.visitor_responses(spark, tables_dir))


def pending_visitor_fetches(spark: SparkSession, tables_dir: str, start: dt.date = START,
                            end: dt.date = END) -> DataFrame:
    """Registered domains and days still lacking a successful day fetch."""
    return visitors.pending_visitor_fetches(_pages(spark, tables_dir),
                                            tables.visitor_responses(spark, tables_dir), start, end)


def site_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-domain daily visitors table from the newest successful day fetches."""
    return visitors.daily_site_visitors(tables.visitor_responses(spark, tables_dir))


def traffic_report(spark: SparkSession, tables_dir: str, start: dt.date = START,
                   end: dt.date = END) -> DataFrame:
    """Requests against visitors per site, date and domain."""
    return traffic.traffic_report(tables.request_counts(spark, tables_dir), _pages(spark, tables_dir),
                                  tables.visitor_responses(spark, tables_dir), start, end)


def selected_traffic_report(spark: SparkSession, tables_dir: str, start: dt.date = START,
                            end: dt.date = END, selection="all") -> DataFrame:
    """The traffic report with visitors only for registry sites chosen by position."""
    return traffic.selected_traffic_report(tables.request_counts(spark, tables_dir),
                                           _registry(spark, tables_dir),
                                           tables.visitor_responses(spark, tables_dir), start, end, selection)


def requests_with_period_visitors(spark: SparkSession, tables_dir: str,
                                  start: dt.date = config.DEFAULT_PERIOD_START,
                                  end: dt.date = config.DEFAULT_PERIOD_END) -> DataFrame:
    """Per site and domain: the range's requests against its stats response."""
    return traffic.requests_with_period_visitors(tables.request_counts(spark, tables_dir),
                                                 tables.visitor_responses(spark, tables_dir), start, end)


def traffic_summary(spark: SparkSession, tables_dir: str, start: dt.date = START,
                    end: dt.date = END) -> DataFrame:
    """One-row summary of the traffic report."""
    return traffic.traffic_summary(traffic_report(spark, tables_dir, start, end))


def site_visitors_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the stored stats responses into a persisted visitors table and return it."""
    table_path = table_path or run_dir(spark, "site_visitors_upsert")
    return upsert_site_visitors(spark, table_path, tables.visitor_responses(spark, tables_dir))


def domain_visitor_gap(spark: SparkSession, tables_dir: str, start: dt.date = START,
                       end: dt.date = END) -> DataFrame:
    """Domains with ad requests but a successful stats fetch of zero visitors, per day."""
    return traffic.domain_visitor_gap(tables.request_counts(spark, tables_dir),
                                      tables.visitor_responses(spark, tables_dir), start, end)


def visitor_drops(spark: SparkSession, tables_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Domain-days whose visitors fell below half of the previous week's mean."""
    return visitors.visitor_drops(tables.visitor_responses(spark, tables_dir), start, end)


def analytics_domain_map(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the table that maps each site's request domains to analytics sites, and return it."""
    table_path = table_path or run_dir(spark, "analytics_domain_map")
    found = domain_matching.analytics_domain_map(tables.request_counts(spark, tables_dir), _pages(spark, tables_dir))
    found.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(found.schema).parquet(table_path)


def matched_traffic_report(spark: SparkSession, tables_dir: str, start: dt.date = START,
                           end: dt.date = END) -> DataFrame:
    """Requests against visitors, also where the site list spells a domain differently."""
    return traffic.matched_traffic_report(tables.request_counts(spark, tables_dir),
                                          analytics_domain_map(spark, tables_dir),
                                          tables.visitor_responses(spark, tables_dir), start, end)


def traffic_ratio_alert(spark: SparkSession, tables_dir: str, start: dt.date = START, end: dt.date = END,
                        factor: float = 3.0) -> DataFrame:
    """Site domains whose ad requests per visitor leave their usual level."""
    report = traffic_report(spark, tables_dir, start - dt.timedelta(days=28), end)
    return traffic.traffic_ratio_alert(report, start, end, factor)


def fetch_registered_sites(spark: SparkSession, tables_dir: str, transport_factory: Callable[[], fetch.Transport],
                           start: dt.date, end: dt.date | None = None, responses_path: str | None = None,
                           max_requests_per_second: float = 10.0) -> DataFrame:
    """Fetch the visitors of every registered site for a day or range; returns every stored response.

    Run again with the same ``responses_path``, it goes on where it was stopped.
    """
    sites = registry.registered_domains(_pages(spark, tables_dir))
    work = fetch.range_requests(sites, start, end) if end and end != start else fetch.day_requests(sites, start)
    path = responses_path or run_dir(spark, "visitor_fetch")
    return fetch.fetch_missing(work, transport_factory, path, max_requests_per_second)


def refresh_visitors(spark: SparkSession, tables_dir: str, transport_factory: Callable[[], fetch.Transport],
                     start: dt.date, end: dt.date, store: str | None = None, run: str = "1",
                     max_requests_per_second: float = 10.0) -> DataFrame:
    """Fetch the visitor counts still lacking for a range and merge them into the visitors table; returns the table.

    ``store`` holds the fetched responses, one folder per ``run``, and the visitors table.  A stopped run,
    started again under its name, asks only for what it hasn't stored; a new name also repeats what
    failed before.  The merge takes the newest success per domain and day among all
    responses of the range, so repeating it changes nothing.
    """
    store = store or run_dir(spark, "visitor_refresh")
    known = tables.visitor_responses(spark, tables_dir)
    fetched_path = os.path.join(store, "responses")
    earlier = tables.read_if_stored(spark, fetched_path)
    if earlier is not None:
        # What this run has stored already is left to the fetch, which skips it.
        earlier = earlier.where(F.col("run").cast("string") != run).select(*known.columns)
    pending = visitors.pending_visitor_fetches(
        _pages(spark, tables_dir), known if earlier is None else known.union(earlier), start, end)
    work = pending.select("domain", F.lit("day").alias("period"), F.col("date").alias("date_from"),
                          F.col("date").alias("date_to"))
    fetched = fetch.fetch_missing(work, transport_factory, os.path.join(fetched_path, f"run={run}"),
                                  max_requests_per_second)
    responses = known.union(fetched.select(*known.columns))
    if earlier is not None:
        responses = responses.union(earlier)
    in_range = F.col("date_from").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return upsert_site_visitors(spark, os.path.join(store, "site_visitors"), responses.where(in_range))
