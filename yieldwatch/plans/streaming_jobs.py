"""Streaming jobs run over a warehouse folder, each with a fresh state folder.

The stored table file is the stream's only input file; rerunning with the
same ``state_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldwatch.session import run_dir
from yieldwatch.streaming import jobs


def streaming_request_totals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Request totals per site, date and domain, maintained by a stream."""
    state_dir = state_dir or run_dir(spark, "streaming_request_totals")
    return jobs.streaming_request_totals(spark, tables_dir, state_dir, pattern="request_counts.parquet")


def streaming_site_visitors(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The daily visitors table, maintained by a stream of stats responses."""
    state_dir = state_dir or run_dir(spark, "streaming_site_visitors")
    return jobs.streaming_site_visitors(spark, tables_dir, state_dir, pattern="visitor_responses.parquet")


def streaming_low_revenue_alert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The alert of every local day, maintained by streams of snapshots."""
    state_dir = state_dir or run_dir(spark, "streaming_low_revenue_alert")
    return jobs.streaming_low_revenue_alert(spark, tables_dir, state_dir,
                                            revenue_pattern="revenue_snapshots.parquet",
                                            cost_pattern="cost_snapshots.parquet")
