"""Ad requests against visitors, per site, day and domain.

Requests and visitors meet on the exact domain string and the date.  Visitors
come only from the analytics site list: a registered domain with no successful
fetch for a day has 0 visitors, and a domain the list lacks has none (null), so
the two cases stay apart and no zero-filling happens after the join.  A domain
shared by two sites gives its visitors to both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch.functions.columns import try_ratio
from yieldwatch.operators.ranking import parse_selection
from yieldwatch.operators.requests import requests_by_day, requests_by_site
from yieldwatch.operators.visitors import daily_site_visitors, visitors_for_period
from yieldwatch.sources.registry import registered_domains


def with_ratios(rows: DataFrame) -> DataFrame:
    """Add ``requests_per_visitor`` (null for null or 0 visitors) and its inverse."""
    return rows.withColumn("requests_per_visitor", try_ratio("total_requests", "visitors")).withColumn(
        "visitors_per_request", try_ratio("visitors", "total_requests")
    )


def traffic_for_domains(requests: DataFrame, responses: DataFrame, domains: DataFrame, start: dt.date,
                        end: dt.date) -> DataFrame:
    """Daily request detail with visitors filled for the given domains only."""
    daily = requests_by_day(requests, start, end)
    visitors = daily_site_visitors(responses, start, end).select("domain", "date", "visitors")
    flagged = domains.select("domain", F.lit(True).alias("listed"))
    joined = daily.join(flagged, "domain", "left").join(visitors, ["domain", "date"], "left")
    rows = joined.select(
        "site_id",
        "date",
        "domain",
        "total_requests",
        F.when(F.col("listed"), F.coalesce(F.col("visitors"), F.lit(0).cast("bigint"))).alias("visitors"),
    )
    return with_ratios(rows)


def traffic_report(requests: DataFrame, registry: DataFrame, responses: DataFrame, start: dt.date,
                   end: dt.date) -> DataFrame:
    """Requests, visitors and both ratios per site, date and domain."""
    return traffic_for_domains(requests, responses, registered_domains(registry), start, end)


def matched_traffic_report(requests: DataFrame, domain_map: DataFrame, responses: DataFrame, start: dt.date,
                           end: dt.date) -> DataFrame:
    """The traffic report with visitors of the analytics site that ``domain_map`` names for each request domain.

    ``analytics_domain`` tells whose visitors they are.  Spellings of one domain share
    that site's visitors, so ``visitors`` must not be added up over them.
    """
    daily = requests_by_day(requests, start, end)
    visitors = daily_site_visitors(responses, start, end).select(
        F.col("domain").alias("analytics_domain"), "date", "visitors")
    mapped = daily.join(domain_map.select("site_id", "domain", "analytics_domain"), ["site_id", "domain"], "left")
    rows = mapped.join(visitors, ["analytics_domain", "date"], "left")
    seen = F.when(F.col("analytics_domain").isNotNull(), F.coalesce(F.col("visitors"), F.lit(0).cast("bigint")))
    return with_ratios(rows.select("site_id", "date", "domain", "analytics_domain", "total_requests",
                                   seen.alias("visitors")))


def selected_domains(registry: DataFrame, selection="all") -> DataFrame:
    """Non-null domains at the chosen 1-based registry positions.

    Repeated positions count once and positions past the end are ignored; when
    no chosen position exists the job fails instead of selecting everything.
    """
    positions = parse_selection(selection)
    if positions is None:
        return registered_domains(registry)
    chosen = registry.where(F.col("position").isin(positions))
    if chosen.isEmpty():
        raise ValueError("no valid position in the selection")
    return chosen.where(F.col("domain").isNotNull()).select("domain").distinct()


def selected_traffic_report(requests: DataFrame, registry: DataFrame, responses: DataFrame,
                            start: dt.date, end: dt.date, selection="all") -> DataFrame:
    """The traffic report with visitors filled only for the selected registry sites."""
    return traffic_for_domains(requests, responses, selected_domains(registry, selection), start, end)


def requests_with_period_visitors(requests: DataFrame, responses: DataFrame, start: dt.date,
                                  end: dt.date) -> DataFrame:
    """Per site and domain: requests of the range against the range's stats response."""
    pairs = requests_by_site(requests, start, end)
    period = visitors_for_period(responses, start, end).select("domain", "visitors")
    return with_ratios(pairs.join(period, "domain", "left")).select(
        "site_id", "domain", "total_requests", "days_with_data", "visitors",
        "requests_per_visitor", "visitors_per_request",
    )


def traffic_summary(report: DataFrame) -> DataFrame:
    """One row: distinct sites and domains, total requests and visitors of the report."""
    return report.agg(
        F.count_distinct("site_id").alias("n_sites"),
        F.count_distinct("domain").alias("n_domains"),
        F.coalesce(F.sum("total_requests"), F.lit(0)).cast("bigint").alias("total_requests"),
        F.coalesce(F.sum("visitors"), F.lit(0)).cast("bigint").alias("total_visitors"),
    )


def domain_visitor_gap(requests: DataFrame, responses: DataFrame, start: dt.date, end: dt.date,
                       min_requests: int = 1000) -> DataFrame:
    """Site, day and domain with ad requests but a successful stats fetch of zero visitors.

    A day with at least ``min_requests`` positive requests and a newest
    successful day fetch reporting 0 visitors for its domain usually means the
    analytics tag is missing from the pages, not that nobody came.
    """
    daily = requests_by_day(requests, start, end).where(F.col("total_requests") >= min_requests)
    seen = daily_site_visitors(responses, start, end).where(F.col("visitors") == 0)
    return daily.join(seen.select("domain", "date", "response_id"), ["domain", "date"]).select(
        "site_id", "date", "domain", "total_requests", "response_id"
    )


def traffic_ratio_alert(report: DataFrame, start: dt.date, end: dt.date, factor: float = 3.0, usual_days: int = 28,
                        min_days: int = 7) -> DataFrame:
    """Days on which a site domain's ad requests per visitor lie ``factor`` times above or below their usual level.

    ``report`` is the traffic report from ``usual_days`` before ``start`` on.  The usual level is the median of the
    domain's values on the calendar days before, at least ``min_days`` of them.
    """
    series = report.where(F.col("requests_per_visitor").isNotNull())
    before = Window.partitionBy("site_id", "domain").orderBy(F.unix_date("date")).rangeBetween(-usual_days, -1)
    rows = series.select(
        "site_id", "domain", "date", "requests_per_visitor",
        F.percentile("requests_per_visitor", F.lit(0.5)).over(before).alias("usual"), F.count("*").over(before).alias("days"))
    rows = rows.where((F.col("days") >= min_days) & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    rows = rows.withColumn("change", F.col("requests_per_visitor") / F.col("usual"))
    direction = F.when(F.col("change") >= factor, "high").when(F.col("change") <= 1 / factor, "low")
    return rows.withColumn("direction", direction).where("direction is not null").drop("days")
