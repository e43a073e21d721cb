"""Streaming request totals, daily visitors and the low-revenue alert.

Each function takes the folder where raw files land (and a file-name
pattern), and a state folder on shared storage that holds the checkpoint and
the changelog.  Calling it again with the same state folder resumes where
the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType, DoubleType

from yieldwatch import config, schemas
from yieldwatch.functions.columns import local_date, snapshot_instant
from yieldwatch.functions.json import fetch_succeeded
from yieldwatch.operators.alerts import apply_alert_rule, figures_from_totals, round_money
from yieldwatch.operators.visitors import day_bucket_sum
from yieldwatch.streaming.changelog import compact, current_table, file_stream, run_update_stream, start_update_stream

REQUEST_TOTALS = StructType([
    StructField("site_id", LongType()),
    StructField("date", DateType()),
    StructField("domain", StringType()),
    StructField("total_requests", LongType()),
])

SITE_VISITORS = StructType([
    StructField("domain", StringType()),
    StructField("date", DateType()),
    StructField("visitors", LongType()),
    StructField("response_id", LongType()),
])

REVENUE_TOTALS = StructType([
    StructField("site_id", LongType()),
    StructField("date", DateType()),
    StructField("instant", TimestampType()),
    StructField("revenue_micros", DoubleType()),
    StructField("domain", StringType()),
])

COST_TOTALS = StructType([
    StructField("site_id", LongType()),
    StructField("date", DateType()),
    StructField("instant", TimestampType()),
    StructField("cost", DoubleType()),
])


def streaming_request_totals(spark: SparkSession, landing_dir: str, state_dir: str,
                             pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Per site, date and domain, the sum of positive requests of every row seen so far."""
    rows = file_stream(spark, landing_dir, schemas.REQUEST_COUNTS, pattern, max_files_per_trigger)
    totals = rows.where(F.col("requests") > 0).groupBy("site_id", "date", "domain").agg(
        F.sum("requests").alias("total_requests")
    )
    run_update_stream(totals, state_dir, "request_totals")
    compact(spark, state_dir, "request_totals", ["site_id", "date", "domain"], REQUEST_TOTALS)
    return current_table(spark, state_dir, "request_totals", ["site_id", "date", "domain"], REQUEST_TOTALS)


def streaming_site_visitors(spark: SparkSession, landing_dir: str, state_dir: str,
                            pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Per domain and day, visitors of the newest successful day fetch seen so far."""
    rows = file_stream(spark, landing_dir, schemas.VISITOR_RESPONSES, pattern, max_files_per_trigger)
    ok = rows.where((F.col("period") == "day") & fetch_succeeded(F.col("status"), F.col("body")))
    scored = ok.select(
        "domain", F.col("date_from").alias("date"), "fetched_at", "response_id",
        day_bucket_sum(F.col("body"), F.col("date_from")).alias("visitors"),
    )
    newest = scored.groupBy("domain", "date").agg(
        F.max_by(F.struct("visitors", "response_id"), F.struct("fetched_at", "response_id")).alias("w")
    ).select("domain", "date", F.col("w.visitors").alias("visitors"), F.col("w.response_id").alias("response_id"))
    run_update_stream(newest, state_dir, "site_visitors")
    compact(spark, state_dir, "site_visitors", ["domain", "date"], SITE_VISITORS)
    return current_table(spark, state_dir, "site_visitors", ["domain", "date"], SITE_VISITORS)


def streaming_low_revenue_alert(spark: SparkSession, landing_dir: str, state_dir: str,
                                revenue_pattern: str = "revenue*.parquet", cost_pattern: str = "cost*.parquet",
                                max_files_per_trigger: int | None = None,
                                max_revenue: float = config.MAX_REVENUE,
                                exclude_site_zero: bool = config.EXCLUDE_SITE_ZERO,
                                tz: str = config.BUSINESS_TZ) -> DataFrame:
    """The alert of every local day with cost rows, kept current as snapshots arrive.

    Each stream keeps snapshot totals per ``(site_id, day, instant)`` in state,
    combined on the map side of every micro-batch.  A late snapshot simply adds
    a newer instant, so it replaces the earlier figures when the alert is read
    from the two changelogs.
    """
    revenue = file_stream(spark, landing_dir, schemas.REVENUE_SNAPSHOTS, revenue_pattern, max_files_per_trigger)
    revenue_totals = revenue.groupBy("site_id", "date", snapshot_instant("timestamp").alias("instant")).agg(
        F.sum("revenue_micros").alias("revenue_micros"), F.max("domain").alias("domain")
    )
    costs = file_stream(spark, landing_dir, schemas.COST_SNAPSHOTS, cost_pattern, max_files_per_trigger)
    cost_totals = costs.groupBy(
        "site_id", local_date("timestamp", tz).alias("date"), snapshot_instant("timestamp").alias("instant")
    ).agg(F.sum("cost").alias("cost"))
    # Both streams run at once and share the cluster; the alert is read once both have drained.
    queries = [start_update_stream(revenue_totals, state_dir, "revenue_totals"),
               start_update_stream(cost_totals, state_dir, "cost_totals")]
    for query in queries:
        query.awaitTermination()
    compact(spark, state_dir, "revenue_totals", ["site_id", "date", "instant"], REVENUE_TOTALS)
    compact(spark, state_dir, "cost_totals", ["site_id", "date", "instant"], COST_TOTALS)
    rev = current_table(spark, state_dir, "revenue_totals", ["site_id", "date", "instant"], REVENUE_TOTALS)
    cost = current_table(spark, state_dir, "cost_totals", ["site_id", "date", "instant"], COST_TOTALS)
    figures = figures_from_totals(cost, rev, None, None, lookback_days=1)
    alert = round_money(apply_alert_rule(figures, max_revenue, exclude_site_zero))
    return alert.select(F.col("date").alias("report_date"), "site_id", "domain", "cost", "revenue")
