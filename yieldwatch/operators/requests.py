"""Ad-request reports: totals per site, day and domain, summaries, bands and rankings.

Request rows are additive.  Zero, negative (corrections) and null requests are
dropped before any sum, and domains are compared exactly: case, white space
and a null domain each make a group of their own.

Everything starts from one aggregate, the daily detail
``(site_id, date, domain) -> total_requests``, which Spark combines on the map
side; the per-pair totals, the summaries and the bands are built from that
small table instead of from the raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.columns import band_predicate, try_ratio
from yieldwatch.operators.ranking import parse_selection, top_k


def positive_requests(requests: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Request rows dated ``start..end`` with a positive count."""
    return requests.where(
        F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")) & (F.col("requests") > 0)
    )


def requests_by_day(requests: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(site_id, date, domain, total_requests)`` over positive rows of the range."""
    return positive_requests(requests, start, end).groupBy("site_id", "date", "domain").agg(
        F.sum("requests").alias("total_requests")
    )


def site_request_changes(requests: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Site-days of ``start..end`` whose ad requests started or stopped.

    ``started``: the site has positive request rows that day and none the
    calendar day before; ``stopped``: it had some the day before and none that
    day.  A stop usually means a broken ad tag, a start a new or repaired one.
    The day before ``start`` is read so the first day is compared as well.

    Each side is the per-(site, day) total, combined on the map side, so a
    site holding many rows is one row per day before the join; the day-shifted
    copy is joined back on ``(site_id, date)``.
    """
    daily = positive_requests(requests, start - dt.timedelta(days=1), end).groupBy("site_id", "date").agg(
        F.sum("requests").alias("requests_after")
    )
    day_before = daily.select(
        "site_id", F.date_add("date", 1).alias("date"), F.col("requests_after").alias("requests_before")
    )
    joined = daily.join(day_before, ["site_id", "date"], "full_outer")
    in_range = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    change = (
        F.when(F.col("requests_before").isNull(), F.lit("started"))
        .when(F.col("requests_after").isNull(), F.lit("stopped"))
    )
    return joined.where(in_range).select("site_id", "date", change.alias("change"),
                                         "requests_before", "requests_after").where(F.col("change").isNotNull())


def pairs_from_daily(daily: DataFrame) -> DataFrame:
    """Per ``(site_id, domain)``: total requests and number of days with data."""
    return daily.groupBy("site_id", "domain").agg(
        F.sum("total_requests").alias("total_requests"),
        F.count("*").alias("days_with_data"),
    )


def requests_by_site(requests: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``(site_id, domain, total_requests, days_with_data)`` for the range."""
    return pairs_from_daily(requests_by_day(requests, start, end))


def pair_order() -> list:
    """Ranking of site and domain pairs: most requests first, then site, then domain."""
    return [F.col("total_requests").desc(), F.col("site_id").asc(), F.col("domain").asc_nulls_last()]


def report_order() -> list:
    """Order of the daily detail report: most requests first, then site, date and domain."""
    return [F.col("total_requests").desc(), F.col("site_id").asc(), F.col("date").asc(),
            F.col("domain").asc_nulls_last()]


def site_totals(requests: DataFrame, start: dt.date, end: dt.date, label_by: str = "largest") -> DataFrame:
    """Requests per site over all its domains, labelled with one domain.

    ``label_by='largest'`` labels a site with the domain of its largest daily
    detail row, ``'earliest'`` with that of its earliest one; ties go to the
    smallest domain, and a real domain wins over a null one.
    """
    daily = requests_by_day(requests, start, end)
    if label_by == "largest":
        first = -F.col("total_requests")
    elif label_by == "earliest":
        first = F.col("date")
    else:
        raise ValueError("label_by must be 'largest' or 'earliest'")
    order = F.struct(first.alias("a"), F.col("domain").isNull().alias("b"), F.col("domain").alias("c"))
    return daily.groupBy("site_id").agg(
        F.min_by("domain", order).alias("domain"),
        F.sum("total_requests").alias("total_requests"),
    )


def request_summary(pairs: DataFrame) -> DataFrame:
    """One row: pair rows, distinct sites and domains, total and mean per row."""
    return pairs.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("site_id").alias("n_sites"),
        F.count_distinct("domain").alias("n_domains"),
        F.coalesce(F.sum("total_requests"), F.lit(0)).cast("bigint").alias("total_requests"),
    ).withColumn("avg_requests_per_row", try_ratio("total_requests", "n_rows"))


def request_extremes(daily: DataFrame) -> DataFrame:
    """One row: the largest and smallest daily totals with their domains."""
    no_domain = F.col("domain").isNull()
    return daily.agg(
        F.max("total_requests").alias("max_requests"),
        F.min_by("domain", F.struct((-F.col("total_requests")).alias("a"), no_domain.alias("b"),
                                    F.col("domain").alias("c"))).alias("max_domain"),
        F.min("total_requests").alias("min_requests"),
        F.min_by("domain", F.struct(F.col("total_requests").alias("a"), no_domain.alias("b"),
                                    F.col("domain").alias("c"))).alias("min_domain"),
    )


def band_counts(rows: DataFrame, value: str, bands, closed_upper: bool, keys: list[str] | None = None,
                with_order: bool = True) -> DataFrame:
    """Count rows per band, one output row per band (and key), empty bands as 0.

    One aggregation computes every band's count side by side; the counts are
    then turned into rows, so all bands appear even when no row falls in them.
    """
    keys = keys or []
    counts = [
        F.count_if(band_predicate(F.col(value), lower, upper, closed_upper)).alias(f"n{order}")
        for order, (_label, lower, upper) in enumerate(bands, start=1)
    ]
    agg = rows.groupBy(*keys).agg(*counts) if keys else rows.agg(*counts)
    entries = F.array(*[
        F.struct(F.lit(order).alias("band_order"), F.lit(label).alias("band"), F.col(f"n{order}").alias("n"))
        for order, (label, _lower, _upper) in enumerate(bands, start=1)
    ])
    exploded = agg.select(*keys, F.inline(entries))
    columns = [*keys, "band_order", "band", "n"] if with_order else [*keys, "band", "n"]
    return exploded.select(*columns)


def request_bands(pairs: DataFrame) -> DataFrame:
    """Pairs per half-open request band: every band listed, in band order."""
    return band_counts(pairs, "total_requests", config.REQUEST_BANDS, closed_upper=False)


def request_bands_by_day(requests: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """For every date with data, pairs per half-open request band."""
    daily = requests_by_day(requests, start, end)
    return band_counts(daily, "total_requests", config.REQUEST_BANDS, closed_upper=False,
                       keys=["date"], with_order=False)


def top_request_pairs(pairs: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` site and domain pairs with the most requests."""
    return top_k(pairs, pair_order(), k, ["site_id", "domain", "total_requests", "days_with_data"])


def top_request_sites(requests: DataFrame, start: dt.date, end: dt.date, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` sites with the most requests over all their domains."""
    per_site = positive_requests(requests, start, end).groupBy("site_id").agg(
        F.sum("requests").alias("total_requests")
    )
    return top_k(per_site, [F.col("total_requests").desc(), F.col("site_id").asc()], k,
                 ["site_id", "total_requests"])


def filter_sites(facts: DataFrame, sites=None) -> DataFrame:
    """Keep the rows of the given sites: ``None`` or an empty list keeps every row.

    ``sites`` is a list of ids (an ``IN`` filter, pushed into the scan) or a
    DataFrame with a ``site_id`` column (a semi join, so repeated ids cannot
    duplicate rows).
    """
    if sites is None:
        return facts
    if isinstance(sites, DataFrame):
        return facts.join(sites.select("site_id"), "site_id", "left_semi")
    ids = [int(s) for s in sites]
    return facts.where(F.col("site_id").isin(ids)) if ids else facts


def detail_for_sites(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily detail rows of the given sites, all their domains.

    ``sites`` is a short list (at most the number of requested positions), so
    it is broadcast; a repeated id cannot duplicate rows in a semi join.
    """
    return daily.join(F.broadcast(sites.select("site_id")), "site_id", "left_semi")


def top_sites_detail(requests: DataFrame, start: dt.date, end: dt.date, k: int = config.TOP_K) -> DataFrame:
    """Daily detail of the sites behind the ``k`` largest pairs."""
    daily = requests_by_day(requests, start, end)
    top = top_request_pairs(pairs_from_daily(daily), k).select("site_id")
    return detail_for_sites(daily, top)


def pairs_at_positions(pairs: DataFrame, positions: list[int]) -> DataFrame:
    """The pairs at the given 1-based positions of the request ranking."""
    ranked = top_k(pairs, pair_order(), max(positions), ["site_id", "domain", "total_requests"])
    return ranked.where(F.col("rank").isin(positions))


def selected_sites_detail(requests: DataFrame, start: dt.date, end: dt.date, selection="all") -> DataFrame:
    """Daily detail of the sites chosen by position in the request ranking.

    ``selection`` is ``'all'``, ``'top10'`` or a list of positions.  When no
    given position exists in the ranking the job fails rather than silently
    selecting every site.
    """
    daily = requests_by_day(requests, start, end)
    positions = parse_selection(selection)
    if positions is None:
        return daily
    chosen = pairs_at_positions(pairs_from_daily(daily), positions)
    if chosen.isEmpty():
        raise ValueError("no valid position in the selection")
    return detail_for_sites(daily, chosen)


def approx_request_quantiles(pairs: DataFrame, quantiles=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-pair totals, each an actual total.

    ``percentile_approx`` keeps a bounded sketch per partition and merges the
    sketches, so the cost does not grow with the number of pairs beyond one
    pass; with ``accuracy`` 10,000 the rank error is at most N / 10,000.
    """
    quantiles = list(quantiles or config.REQUEST_QUANTILES)
    agg = pairs.agg(
        F.percentile_approx("total_requests", quantiles, accuracy).alias("values"),
        F.count("*").alias("n_values"),
    )
    entries = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                           F.col("values").alias("value"))
    return agg.select(F.inline(entries), "n_values").select(
        F.col("quantile").cast("double"), F.col("value").cast("bigint"), "n_values"
    )
