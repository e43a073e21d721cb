"""Visitor counts from stored analytics stats responses.

Each row of the responses table is one fetch: a domain, a period (``day`` or a
``custom`` range), the dates asked for, the HTTP status and the raw body.
Fetches are retried, so one request key can have several responses; the
newest one (greatest ``fetched_at``, then ``response_id``) is the one that
counts.  Picking it is a ``max_by`` aggregation, combined on the map side, and
only the winning bodies are parsed.

A fetch succeeds with status 200 and a JSON-object body; ``{}`` and an empty
``results`` are successes with no buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.json import fetch_succeeded, result_buckets, text_date
from yieldwatch.operators.ranking import top_k
from yieldwatch.operators.requests import band_counts
from yieldwatch.sources.registry import registered_domains



def newest_first() -> Column:
    """Ordering of retried fetches: greatest ``fetched_at``, then greatest ``response_id``."""
    return F.struct("fetched_at", "response_id")


def newest_responses(responses: DataFrame, keys: list[str]) -> DataFrame:
    """The newest response per key, all its columns; pass what was read from a body, not the body itself."""
    others = [c for c in responses.columns if c not in keys]
    winner = responses.groupBy(*keys).agg(
        F.max_by(F.struct(*others), newest_first()).alias("w"), F.count("*").alias("attempts")
    )
    return winner.select(*keys, "w.*", "attempts")


def visitor_series(responses: DataFrame) -> DataFrame:
    """One row per bucket of every successful response, any period."""
    ok = responses.where(fetch_succeeded(F.col("status"), F.col("body")))
    exploded = ok.select(
        "response_id", "domain", F.posexplode(result_buckets(F.col("body"))).alias("pos", "bucket")
    )
    return exploded.select(
        "response_id",
        "domain",
        (F.col("pos") + 1).cast("int").alias("bucket_index"),
        F.col("bucket.date").alias("bucket_text"),
        text_date(F.col("bucket.date")).alias("bucket_date"),
        F.col("bucket.visitors").alias("visitors"),
    )


def exact_day_visitors(body: Column, day: Column) -> Column:
    """``visitors`` of the first bucket whose date text equals ``day`` exactly, else 0.

    A text with a time part (``2024-01-15 13:00:00``) never matches, and later
    buckets for the same day are ignored.
    """
    day_text = day.cast("string")
    matches = F.filter(result_buckets(body), lambda b: b["date"] == day_text)
    return F.coalesce(F.try_element_at(matches, F.lit(1))["visitors"], F.lit(0)).cast("bigint")


def day_bucket_sum(body: Column, day: Column) -> Column:
    """Sum of ``visitors`` over buckets whose date text begins with ``day``; 0 if none."""
    day_text = day.cast("string")
    matching = F.filter(result_buckets(body), lambda b: F.startswith(b["date"], day_text))
    total = F.aggregate(matching, F.lit(0).cast("bigint"),
                        lambda acc, b: acc + F.coalesce(b["visitors"], F.lit(0).cast("bigint")))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def all_buckets_sum(body: Column) -> Column:
    """Sum of ``visitors`` over every bucket; 0 for none."""
    total = F.aggregate(result_buckets(body), F.lit(0).cast("bigint"),
                        lambda acc, b: acc + F.coalesce(b["visitors"], F.lit(0).cast("bigint")))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def day_responses(responses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Responses of the ``day`` period asking for a date in ``start..end``."""
    return responses.where(
        (F.col("period") == "day")
        & F.col("date_from").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def visitors_for_days(responses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per fetched domain and day: visitors read from the newest day response.

    Columns ``domain, date, visitors, fetch_ok, response_id``; the newest
    response counts whatever its status, and a failure gives 0 visitors.
    """
    ok = fetch_succeeded(F.col("status"), F.col("body"))
    read = day_responses(responses, start, end).select(
        "domain",
        F.col("date_from").alias("date"),
        "fetched_at",
        "response_id",
        F.when(ok, exact_day_visitors(F.col("body"), F.col("date_from"))).otherwise(F.lit(0).cast("bigint"))
        .alias("visitors"),
        ok.alias("fetch_ok"),
    )
    return newest_responses(read, ["domain", "date"]).select("domain", "date", "visitors", "fetch_ok", "response_id")


def visitors_for_day(responses: DataFrame, day: dt.date) -> DataFrame:
    """Visitors of each fetched domain for ``day`` (exact bucket match, newest fetch)."""
    return visitors_for_days(responses, day, day)


def visitors_for_period(responses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Visitors of each fetched domain over ``start..end`` as the sum of all buckets.

    This is a sum of daily counts, not a count of distinct people.
    """
    matching = responses.where(
        (F.col("period") == "custom")
        & (F.col("date_from") == F.lit(start).cast("date"))
        & (F.col("date_to") == F.lit(end).cast("date"))
    )
    ok = fetch_succeeded(F.col("status"), F.col("body"))
    visitors = F.when(ok, all_buckets_sum(F.col("body"))).otherwise(F.lit(0).cast("bigint"))
    read = matching.select("domain", "fetched_at", "response_id", visitors.alias("visitors"), ok.alias("fetch_ok"))
    return newest_responses(read, ["domain"]).select(
        "domain",
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        "visitors",
        "fetch_ok",
    )


def daily_site_visitors(responses: DataFrame, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """The visitors table: per domain and day, the newest successful day fetch.

    Columns ``domain, date, visitors, response_id, fetched_at``.  A later
    failure never replaces an earlier success.  ``visitors`` sums the buckets
    whose date text begins with the day, so hourly buckets add up.
    """
    rows = responses.where(F.col("period") == "day")
    if start is not None and end is not None:
        rows = rows.where(F.col("date_from").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    ok = rows.where(fetch_succeeded(F.col("status"), F.col("body")))
    read = ok.select("domain", F.col("date_from").alias("date"), "fetched_at", "response_id",
                     day_bucket_sum(F.col("body"), F.col("date_from")).alias("visitors"))
    return newest_responses(read, ["domain", "date"]).select("domain", "date", "visitors", "response_id", "fetched_at")


def visitor_drops(responses: DataFrame, start: dt.date, end: dt.date, baseline_days: int = 7,
                  min_history: int = 4, drop_ratio: float = 0.5) -> DataFrame:
    """Domain-days of ``start..end`` whose visitors fell below ``drop_ratio`` of the recent mean.

    Each day's visitors come from the newest successful day fetch.  The
    baseline is the mean over the domain's fetched days among the previous
    ``baseline_days`` calendar days (the day itself excluded); a day needs at
    least ``min_history`` of them.  Such a drop with steady ad requests points
    at lost traffic or a broken analytics tag.  The window runs over each
    domain's daily series (one row per day), whatever the number of raw
    responses.
    """
    series = daily_site_visitors(responses, start - dt.timedelta(days=baseline_days), end)
    before = Window.partitionBy("domain").orderBy(F.unix_date("date")).rangeBetween(-baseline_days, -1)
    based = series.select(
        "domain", "date", "visitors",
        F.count("visitors").over(before).alias("baseline_days"),
        F.sum("visitors").over(before).alias("baseline_sum"),
    )
    dropped = F.col("visitors") * F.col("baseline_days") < F.col("baseline_sum") * F.lit(drop_ratio)
    in_range = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return based.where(in_range & (F.col("baseline_days") >= min_history) & dropped).select(
        "domain", "date", "visitors", "baseline_days",
        (F.col("baseline_sum") / F.col("baseline_days")).alias("baseline_mean"),
    )


def visitors_report(registry: DataFrame, responses: DataFrame, day: dt.date) -> DataFrame:
    """Every registered domain with its visitors of ``day``; failures and gaps give 0.

    ``registry`` is the site list, numbered or as raw pages.
    """
    sites = registered_domains(registry)
    fetched = visitors_for_day(responses, day).select("domain", "visitors", "fetch_ok")
    joined = sites.join(fetched, "domain", "left")
    return joined.select(
        "domain",
        F.lit(day).cast("date").alias("date"),
        F.coalesce(F.col("visitors"), F.lit(0).cast("bigint")).alias("visitors"),
        F.coalesce(F.col("fetch_ok"), F.lit(False)).alias("fetch_ok"),
    )


def visitors_report_by_day(registry: DataFrame, responses: DataFrame, start: dt.date,
                           end: dt.date) -> DataFrame:
    """The visitors report of every day of a range: registered domains times days.

    Each registered domain is expanded to the days of the range on its own
    executor (a generator, not a join), then matched with the day's newest
    fetch by ``(domain, date)``.
    """
    sites = registered_domains(registry).select(
        "domain", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
    fetched = visitors_for_days(responses, start, end).select("domain", "date", "visitors", "fetch_ok")
    joined = sites.join(fetched, ["domain", "date"], "left")
    return joined.select(
        "domain",
        "date",
        F.coalesce(F.col("visitors"), F.lit(0).cast("bigint")).alias("visitors"),
        F.coalesce(F.col("fetch_ok"), F.lit(False)).alias("fetch_ok"),
    )


def visitor_summary(report: DataFrame) -> DataFrame:
    """One row: sites, total, mean, busiest and quietest site, zero and large sites."""
    return report.agg(
        F.count("*").alias("n_sites"),
        F.sum("visitors").alias("total_visitors"),
        F.avg("visitors").alias("avg_visitors"),
        F.max("visitors").alias("max_visitors"),
        F.min_by("domain", F.struct((-F.col("visitors")).alias("a"), F.col("domain").alias("b")))
        .alias("busiest_domain"),
        F.min("visitors").alias("min_visitors"),
        F.min_by("domain", F.struct(F.col("visitors").alias("a"), F.col("domain").alias("b")))
        .alias("quietest_domain"),
        F.count_if(F.col("visitors") == 0).alias("n_zero"),
        F.count_if(F.col("visitors") > 1000).alias("n_over_1000"),
    )


def visitor_bands(report: DataFrame) -> DataFrame:
    """Registered sites per closed visitor band, every band listed."""
    return band_counts(report, "visitors", config.VISITOR_BANDS, closed_upper=True)


def visitor_bands_by_day(report_by_day: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Registered sites per closed visitor band for every day of the range, also when no site is registered."""
    days = report_by_day.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"),
        # In no band: the row only makes its day appear.
        F.lit(None).cast("bigint").alias("visitors"),
    )
    return band_counts(report_by_day.select("date", "visitors").union(days), "visitors", config.VISITOR_BANDS,
                       closed_upper=True, keys=["date"], with_order=False)


def top_visitor_sites(report: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` registered domains with the most visitors."""
    return top_k(report, [F.col("visitors").desc(), F.col("domain").asc()], k, ["domain", "visitors"])


def failed_visitor_fetches(responses: DataFrame) -> DataFrame:
    """Fetch keys whose newest attempt failed, with that attempt and the attempt count."""
    keys = ["domain", "period", "date_from", "date_to"]
    ok = fetch_succeeded(F.col("status"), F.col("body")).alias("fetch_ok")
    failed = newest_responses(responses.select(*keys, "fetched_at", "response_id", "status", ok), keys).where(~F.col("fetch_ok"))
    return failed.select(*keys, "status", "fetched_at", "attempts")


def pending_visitor_fetches(registry: DataFrame, responses: DataFrame, start: dt.date,
                            end: dt.date) -> DataFrame:
    """Registered domains and days of a range still lacking a successful day fetch."""
    sites = registered_domains(registry).select(
        "domain", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
    rows = day_responses(responses, start, end).select(
        "domain", F.col("date_from").alias("date"), fetch_succeeded(F.col("status"), F.col("body")).alias("ok")
    )
    per_key = rows.groupBy("domain", "date").agg(
        F.count("*").alias("attempts"), F.max(F.col("ok").cast("int")).alias("any_ok")
    )
    joined = sites.join(per_key, ["domain", "date"], "left")
    return joined.where(F.coalesce(F.col("any_ok"), F.lit(0)) == 0).select(
        "domain", "date", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")
    )
