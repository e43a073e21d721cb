"""Read the raw tables of a warehouse folder with their declared schemas.

A warehouse folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Every reader selects the declared columns only, so a scan
reads no column a job does not use once Catalyst has pruned the plan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldwatch import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a warehouse folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table by name, enforcing its declared schema.

    A declared column that the files lack is an error: read as nulls, it would
    turn missing figures into false ones.
    """
    schema, path = schemas.TABLES[name], table_path(folder, name)
    stored = spark.read.parquet(path)
    kinds = {f.name: f.dataType for f in stored.schema.fields}
    missing = [c for c in schema.names if c not in kinds]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    if all(kinds[f.name] == f.dataType for f in schema.fields):
        return stored.select(*schema.names)
    return spark.read.schema(schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written; any other failure is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def revenue_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "revenue_snapshots")


def cost_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cost_snapshots")


def campaign_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_stats")


def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_counts")


def registry_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_pages")


def visitor_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visitor_responses")


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_columns")


def open_tables(spark: SparkSession, folder: str, names: list[str]) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Open each named table that can be read; report the others with the reason.

    Opening a Parquet location lists its files but scans no rows.  Tables with
    a declared schema are read with it; others with the schema stored in the
    files.
    """
    readable: dict[str, DataFrame] = {}
    failed: dict[str, str] = {}
    for name in names:
        try:
            if name in schemas.TABLES:
                readable[name] = read_table(spark, folder, name)
            else:
                readable[name] = spark.read.parquet(table_path(folder, name))
        except Exception as exc:  # a missing or unreadable table is recorded, not fatal
            failed[name] = f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}"
    return readable, failed
