"""Jobs of the ad-request reports over a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from yieldwatch import config
from yieldwatch.operators import approx, profitability, requests, sketches
from yieldwatch.session import run_dir
from yieldwatch.sources import tables
from yieldwatch.sources.ingest import write_partitioned

START = config.DEFAULT_START
END = config.DEFAULT_END


def requests_by_day(spark: SparkSession, tables_dir: str, start: dt.date = START,
                    end: dt.date = END) -> DataFrame:
    """Positive ad requests per site, date and domain."""
    return requests.requests_by_day(tables.request_counts(spark, tables_dir), start, end)


def requests_by_site(spark: SparkSession, tables_dir: str, start: dt.date = START,
                     end: dt.date = END) -> DataFrame:
    """Positive ad requests and days with data per site and domain."""
    return requests.requests_by_site(tables.request_counts(spark, tables_dir), start, end)


def site_totals(spark: SparkSession, tables_dir: str, start: dt.date = START, end: dt.date = END,
                label_by: str = "largest") -> DataFrame:
    """Requests per site over all domains, labelled with one domain."""
    return requests.site_totals(tables.request_counts(spark, tables_dir), start, end, label_by)


def site_request_changes(spark: SparkSession, tables_dir: str, start: dt.date = START,
                         end: dt.date = END) -> DataFrame:
    """Site-days whose ad requests started or stopped against the day before."""
    return requests.site_request_changes(tables.request_counts(spark, tables_dir), start, end)


def request_summary(spark: SparkSession, tables_dir: str, start: dt.date = START,
                    end: dt.date = END) -> DataFrame:
    """One-row summary of the per-pair totals."""
    return requests.request_summary(requests_by_site(spark, tables_dir, start, end))


def request_extremes(spark: SparkSession, tables_dir: str, start: dt.date = START,
                     end: dt.date = END) -> DataFrame:
    """Largest and smallest daily totals with their domains."""
    return requests.request_extremes(requests_by_day(spark, tables_dir, start, end))


def request_bands(spark: SparkSession, tables_dir: str, start: dt.date = START,
                  end: dt.date = END) -> DataFrame:
    """Site and domain pairs per request-volume band."""
    return requests.request_bands(requests_by_site(spark, tables_dir, start, end))


def request_bands_by_day(spark: SparkSession, tables_dir: str, start: dt.date = START,
                         end: dt.date = END) -> DataFrame:
    """Pairs per request-volume band for every day with data."""
    return requests.request_bands_by_day(tables.request_counts(spark, tables_dir), start, end)


def top_request_pairs(spark: SparkSession, tables_dir: str, start: dt.date = START,
                      end: dt.date = END) -> DataFrame:
    """The ten site and domain pairs with the most requests."""
    return requests.top_request_pairs(requests_by_site(spark, tables_dir, start, end))


def top_request_sites(spark: SparkSession, tables_dir: str, start: dt.date = START,
                      end: dt.date = END) -> DataFrame:
    """The ten sites with the most requests."""
    return requests.top_request_sites(tables.request_counts(spark, tables_dir), start, end)


def all_sites_report(spark: SparkSession, tables_dir: str, start: dt.date = START,
                     end: dt.date = END) -> DataFrame:
    """Daily request detail of every site, in report order."""
    daily = requests_by_day(spark, tables_dir, start, end)
    return daily.orderBy(*requests.report_order())


def top_sites_report(spark: SparkSession, tables_dir: str, start: dt.date = START,
                     end: dt.date = END) -> DataFrame:
    """Daily request detail of the sites behind the ten largest pairs."""
    return requests.top_sites_detail(tables.request_counts(spark, tables_dir), start, end)


def selected_sites_report(spark: SparkSession, tables_dir: str, start: dt.date = START,
                          end: dt.date = END, selection="all") -> DataFrame:
    """Daily request detail of the sites chosen by position in the ranking."""
    return requests.selected_sites_detail(tables.request_counts(spark, tables_dir), start, end, selection)


def approx_request_quantiles(spark: SparkSession, tables_dir: str, start: dt.date = START,
                             end: dt.date = END) -> DataFrame:
    """Approximate median and upper quantiles of per-pair request totals."""
    return requests.approx_request_quantiles(requests_by_site(spark, tables_dir, start, end))


def approx_daily_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sites and domains with revenue rows, per day."""
    return approx.approx_daily_distinct_counts(tables.revenue_snapshots(spark, tables_dir))


def revenue_per_thousand_requests(spark: SparkSession, tables_dir: str, start: dt.date = START,
                                  end: dt.date = END) -> DataFrame:
    """Latest-snapshot revenue per thousand positive requests, per site and day."""
    return profitability.revenue_per_thousand_requests(
        tables.revenue_snapshots(spark, tables_dir), tables.request_counts(spark, tables_dir), start, end
    )


def daily_distinct_sketches(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                            end: dt.date | None = None, table_path: str | None = None,
                            lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Distinct sites and domains of a range, or of the week and month up to each day, from stored daily summaries.

    The summaries of the days in the ad requests replace their own days in ``table_path`` and no others.
    """
    table_path = table_path or run_dir(spark, "daily_distinct_sketches")
    summaries = sketches.daily_summaries(tables.request_counts(spark, tables_dir))
    write_partitioned(summaries, table_path, "date")
    stored = spark.read.schema(summaries.schema).parquet(table_path)
    ranges = sketches.single_range(stored, start, end) if start and end else sketches.trailing_ranges(stored, list(lengths))
    return sketches.distinct_counts(stored, ranges)
