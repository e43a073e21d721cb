"""Ingest jobs: raw files to validated, date-partitioned tables plus quarantine.

With ``start`` and ``end`` a job loads and replaces only the days of that range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from yieldwatch import schemas
from yieldwatch.session import run_dir
from yieldwatch.sources import ingest, tables


def _run(spark: SparkSession, tagged: DataFrame, out_dir: str, partition_column: str, schema,
         start: dt.date | None, end: dt.date | None) -> DataFrame:
    ingest.write_checked(tagged, out_dir, partition_column, start, end)
    return ingest.read_valid(spark, out_dir, schema)


def ingest_revenue_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Load revenue snapshots, quarantine invalid rows, write by ``date``; return the valid table."""
    out_dir = out_dir or run_dir(spark, "ingest_revenue_snapshots")
    tagged = ingest.revenue_tagged(tables.revenue_snapshots(spark, tables_dir))
    return _run(spark, tagged, out_dir, "date", schemas.REVENUE_SNAPSHOTS, start, end)


def ingest_cost_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Load cost snapshots with their local day, quarantine invalid rows, write by ``local_date``."""
    out_dir = out_dir or run_dir(spark, "ingest_cost_snapshots")
    tagged = ingest.cost_tagged(tables.cost_snapshots(spark, tables_dir))
    return _run(spark, tagged, out_dir, "local_date", schemas.INGESTED_COSTS, start, end)


def ingest_request_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Load request rows, quarantine unusable rows, write by ``date``; return the valid table."""
    out_dir = out_dir or run_dir(spark, "ingest_request_counts")
    tagged = ingest.request_tagged(tables.request_counts(spark, tables_dir))
    return _run(spark, tagged, out_dir, "date", schemas.REQUEST_COUNTS, start, end)
