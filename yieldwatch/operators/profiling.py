"""Profile a warehouse: which tables exist, their size, described columns and previews.

The catalog description (one row per described column) and the row counts are
both tables, so the profile is built with joins and aggregations; the only
driver-side step is asking which table locations can be opened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from yieldwatch import config
from yieldwatch.functions.columns import shorten_text

COUNTS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("expected", BooleanType()),
    StructField("present", BooleanType()),
    StructField("row_count", LongType()),
])


def table_row_counts(spark: SparkSession, readable: dict[str, DataFrame], expected: list[str],
                     probed: list[str] | None = None) -> DataFrame:
    """One row per expected or present table: flags and row count (null when absent).

    ``readable`` maps the names that could be opened to their DataFrames;
    ``probed`` lists every name that was tried.  Counts of all present tables
    run as one job.
    """
    names = sorted(set(expected) | set(readable) | set(probed or []))
    rows = [
        (name, name in expected, name in readable)
        for name in names
        if name in expected or name in readable
    ]
    flags = spark.createDataFrame(rows, "table_name string, expected boolean, present boolean")
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in sorted(readable.items())]
    if not counts:
        return flags.withColumn("row_count", F.lit(None).cast("bigint"))
    all_counts = reduce(DataFrame.unionByName, counts)
    return flags.join(F.broadcast(all_counts), "table_name", "left").select(
        "table_name", "expected", "present", "row_count"
    )


def column_profile(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Every described column beside its table's row count (null when unreadable)."""
    sizes = counts.where(F.col("present")).select("table_name", "row_count")
    return catalog.join(F.broadcast(sizes), "table_name", "left").select(
        "table_name", "column_name", "data_type", "comment", "row_count"
    )


def preview_value(field: StructField) -> F.Column:
    """Text of one value for a preview: NULL for null, long strings shortened."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        text = shorten_text(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def table_preview(table: DataFrame, name: str, n: int = config.PREVIEW_ROWS) -> DataFrame:
    """At most ``n`` rows of a table, each as one ``' | '``-joined line."""
    line = F.concat_ws(" | ", *[preview_value(f) for f in table.schema.fields])
    return table.limit(n).select(F.lit(name).alias("table_name"), line.alias("line"))


def column_search(catalog: DataFrame, pattern: str = config.COLUMN_PATTERN) -> DataFrame:
    """Described columns whose name contains a match of ``pattern``, ASCII case ignored.

    Java's ``(?i)`` folds only ASCII letters, so full-width look-alikes do not match.
    """
    return catalog.where(F.col("column_name").rlike(f"(?i){pattern}")).select(
        "table_name", "column_name", "data_type"
    )


def column_matches_by_table(matches: DataFrame) -> DataFrame:
    """Per table: number of matching columns and their sorted names."""
    return matches.groupBy("table_name").agg(
        F.count("*").alias("n"), F.sort_array(F.collect_list("column_name")).alias("columns")
    )
