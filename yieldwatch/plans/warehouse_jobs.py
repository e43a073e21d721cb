"""Jobs that map sites to domains and profile the warehouse."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.operators import domains, profiling
from yieldwatch.session import run_dir
from yieldwatch.sources import tables


def site_domain_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site and domain pair seen in revenue or request rows, with registry membership."""
    return domains.site_domain_map(tables.revenue_snapshots(spark, tables_dir), tables.request_counts(spark, tables_dir),
                                   tables.registry_pages(spark, tables_dir))


def shared_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains used by more than one site."""
    return domains.shared_domains(tables.revenue_snapshots(spark, tables_dir), tables.request_counts(spark, tables_dir))


def shared_domain_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites grouped into families linked by shared domains."""
    return domains.shared_domain_groups(tables.revenue_snapshots(spark, tables_dir),
                                        tables.request_counts(spark, tables_dir))


def unmatched_domains(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                      end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Registry domains without requests, and request domains the registry lacks."""
    return domains.unmatched_domains(tables.registry_pages(spark, tables_dir),
                                     tables.request_counts(spark, tables_dir), start, end)


def _probe(spark: SparkSession, tables_dir: str, expected: list[str]):
    catalog = tables.catalog_columns(spark, tables_dir)
    described = [r.table_name for r in catalog.select("table_name").distinct().collect()]
    probed = sorted(set(expected) | set(described))
    readable, failed = tables.open_tables(spark, tables_dir, probed)
    return catalog, readable, failed, probed


def table_row_counts(spark: SparkSession, tables_dir: str,
                     expected: list[str] | None = None) -> DataFrame:
    """Expected and present tables with their row counts.

    The names tried are the expected ones and those the catalog describes.
    """
    expected = list(expected or config.EXPECTED_TABLES)
    _catalog, readable, _failed, probed = _probe(spark, tables_dir, expected)
    return profiling.table_row_counts(spark, readable, expected, probed)


def column_profile(spark: SparkSession, tables_dir: str, expected: list[str] | None = None) -> DataFrame:
    """Described columns beside their table's row count."""
    expected = list(expected or config.EXPECTED_TABLES)
    catalog, readable, _failed, probed = _probe(spark, tables_dir, expected)
    return profiling.column_profile(catalog, profiling.table_row_counts(spark, readable, expected, probed))


def table_preview(spark: SparkSession, tables_dir: str, names: list[str] | None = None,
                  n: int = config.PREVIEW_ROWS) -> DataFrame:
    """A few rows of each readable table as text lines."""
    names = list(names or config.EXPECTED_TABLES)
    readable, _failed = tables.open_tables(spark, tables_dir, names)
    previews = [profiling.table_preview(df, name, n) for name, df in sorted(readable.items())]
    result = previews[0]
    for p in previews[1:]:
        result = result.unionByName(p)
    return result


def column_search(spark: SparkSession, tables_dir: str, pattern: str = config.COLUMN_PATTERN) -> DataFrame:
    """Described columns whose names match ``pattern``, case ignored."""
    return profiling.column_search(tables.catalog_columns(spark, tables_dir), pattern)


def column_matches_by_table(spark: SparkSession, tables_dir: str,
                            pattern: str = config.COLUMN_PATTERN) -> DataFrame:
    """Matching column names grouped per table."""
    return profiling.column_matches_by_table(column_search(spark, tables_dir, pattern))


def profile_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   expected: list[str] | None = None, pattern: str = config.COLUMN_PATTERN,
                   n: int = config.PREVIEW_ROWS) -> DataFrame:
    """Profile the warehouse and write every part as a table under ``out_dir``.

    Writes ``table_row_counts`` (missing expected tables flagged),
    ``column_profile``, ``table_preview``, ``column_search``,
    ``column_matches_by_table`` and ``unreadable_tables`` (tables that could not
    be opened, with the reason).  Returns the column profile as written.
    """
    expected = list(expected or config.EXPECTED_TABLES)
    out_dir = out_dir or run_dir(spark, "profile_tables")
    catalog, readable, failed, probed = _probe(spark, tables_dir, expected)
    counts = profiling.table_row_counts(spark, readable, expected, probed)
    profile = profiling.column_profile(catalog, counts)
    previews = [profiling.table_preview(df, name, n) for name, df in sorted(readable.items())]
    preview = previews[0]
    for p in previews[1:]:
        preview = preview.unionByName(p)
    matches = profiling.column_search(catalog, pattern)
    outputs = {
        "table_row_counts": counts,
        "column_profile": profile,
        "table_preview": preview,
        "column_search": matches,
        "column_matches_by_table": profiling.column_matches_by_table(matches),
        "unreadable_tables": spark.createDataFrame(sorted(failed.items()), "table_name string, reason string"),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "column_profile")).select(
        "table_name", "column_name", "data_type", "comment", F.col("row_count").cast("bigint")
    )
