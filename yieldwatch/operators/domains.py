"""How numeric sites and domain names relate across the tables.

The warehouse keys sites by number while the analytics service keys them by
domain, and nothing makes the mapping one-to-one: a site can report several
domains (an ``m.`` variant, a renamed domain) and a domain can be shared by
sites.  These operators make the mapping visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch.operators.requests import positive_requests
from yieldwatch.session import ensure_checkpoint_dir
from yieldwatch.sources.registry import registered_domains


def _site_domain_days(revenue: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct ``(site_id, domain, date, source)`` with a non-null domain in either table."""
    rev = revenue.where(F.col("domain").isNotNull()).select(
        "site_id", "domain", "date", F.lit("revenue").alias("source")
    )
    req = requests.where(F.col("domain").isNotNull()).select(
        "site_id", "domain", "date", F.lit("requests").alias("source")
    )
    return rev.unionByName(req).distinct()


def site_domain_map(revenue: DataFrame, requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Per ``(site_id, domain)``: first and last date, days per table, and registry membership."""
    days = _site_domain_days(revenue, requests)
    pairs = days.groupBy("site_id", "domain").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("source") == "revenue").alias("revenue_days"),
        F.count_if(F.col("source") == "requests").alias("request_days"),
    )
    listed = registered_domains(registry).select("domain", F.lit(True).alias("listed"))
    joined = pairs.join(listed, "domain", "left")
    return joined.select(
        "site_id", "domain", "first_date", "last_date", "revenue_days", "request_days",
        F.coalesce(F.col("listed"), F.lit(False)).alias("registered"),
    )


def site_domain_edges(revenue: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct ``(site_id, domain)`` pairs of both tables, domain neither null nor empty."""
    def pairs(df: DataFrame) -> DataFrame:
        return df.where(F.col("domain").isNotNull() & (F.col("domain") != "")).select("site_id", "domain")

    return pairs(revenue).unionByName(pairs(requests)).distinct()


def shared_domains(revenue: DataFrame, requests: DataFrame) -> DataFrame:
    """Domains used by at least two sites, with the sorted list of those sites."""
    per_domain = site_domain_edges(revenue, requests).groupBy("domain").agg(
        F.count("*").alias("n_sites"), F.sort_array(F.collect_list("site_id")).alias("site_ids")
    )
    return per_domain.where(F.col("n_sites") >= 2)


def _label_sum(labels: DataFrame):
    """Exact sum of all labels, as a decimal so that it cannot overflow."""
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def shared_domain_groups(revenue: DataFrame, requests: DataFrame) -> DataFrame:
    """Site families: connected components of the site-domain graph.

    Labels propagate by alternating minimum steps, site -> domain -> site,
    each an aggregation combined on the map side, followed by a pointer jump
    (a site takes the label of its label), which roughly halves the remaining
    distance each round.  Each round's labels are checkpointed to the shared
    folder so the lineage stays short, and the loop ends when no label changes;
    the number of rounds is bounded by the graph's diameter, not by its size.
    A label never grows (every step takes a minimum that includes the site's
    own label), so "no label changed" is the same as "the exact sum of all
    labels did not change": one aggregate over the checkpointed labels instead
    of a join with the previous round.  The group id is the smallest site id
    in the component.
    """
    spark = revenue.sparkSession
    ensure_checkpoint_dir(spark)
    edges = site_domain_edges(revenue, requests).checkpoint()
    labels = edges.select("site_id").distinct().withColumn("label", F.col("site_id")).checkpoint()
    total = _label_sum(labels)
    while True:
        domain_labels = edges.join(labels, "site_id").groupBy("domain").agg(F.min("label").alias("label"))
        site_labels = edges.join(domain_labels, "domain").groupBy("site_id").agg(F.min("label").alias("label"))
        jumped = site_labels.alias("s").join(
            site_labels.select(F.col("site_id").alias("hop"), F.col("label").alias("hop_label")),
            F.col("s.label") == F.col("hop"),
            "left",
        ).select("s.site_id", F.least(F.col("s.label"), F.coalesce(F.col("hop_label"), F.col("s.label"))).alias("label"))
        labels = jumped.checkpoint()
        previous, total = total, _label_sum(labels)
        if total == previous:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("n_sites"))
    domains = edges.join(labels, "site_id").select("label", "domain").distinct().groupBy("label").agg(
        F.count("*").alias("n_domains")
    )
    return labels.join(sizes, "label").join(domains, "label").select(
        "site_id", F.col("label").alias("group_id"), "n_sites", "n_domains"
    )


def unmatched_domains(registry: DataFrame, requests: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Domains only in the site list, or only in the range's positive request rows."""
    listed = registered_domains(registry).select("domain", F.lit(1).alias("in_registry"), F.lit(0).alias("in_requests"))
    requested = positive_requests(requests, start, end).where(F.col("domain").isNotNull()).select(
        "domain", F.lit(0).alias("in_registry"), F.lit(1).alias("in_requests")
    )
    both = listed.unionByName(requested).groupBy("domain").agg(
        F.max("in_registry").alias("r"), F.max("in_requests").alias("q")
    )
    return both.where(F.col("r") + F.col("q") == 1).select(
        "domain", F.when(F.col("r") == 1, F.lit("registry_only")).otherwise(F.lit("requests_only")).alias("side")
    )
