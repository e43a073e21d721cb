"""Ingest raw snapshot and request files into date-partitioned tables.

Rows are read with the declared schema and checked; each row gets the reason
it is invalid, or none.  One job then writes every row: the valid rows
unchanged (repeated rows stay repeated, since snapshot and request rows add up)
into one folder, the quarantined ones with their reason into another, both
partitioned by day.  The raw input is thus scanned once, and a plain read of
the valid folder gives valid rows only.  Spark sizes the files: small days
share a task and large ones are split.

Reloading replaces exactly the loaded days in both folders, also where a day
has no valid or no quarantined rows any more, and leaves the others alone; a retried
job cannot double rows.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from yieldwatch import config
from yieldwatch.functions.columns import local_date
from yieldwatch.sources.tables import read_if_stored


def _bad_number(col: str) -> Column:
    value = F.col(col)
    return value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))


def with_reason(rows: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the first failed check's name, null for a valid row."""
    reason = F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return rows.withColumn("reason", reason)


def split_rows(rows: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, quarantined rows with reason)``."""
    tagged = with_reason(rows, checks)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def revenue_checks() -> list[tuple[str, Column]]:
    return [
        ("null site_id", F.col("site_id").isNull()),
        ("null timestamp", F.col("timestamp").isNull()),
        ("null date", F.col("date").isNull()),
        ("invalid revenue_micros", _bad_number("revenue_micros")),
    ]


def cost_checks() -> list[tuple[str, Column]]:
    return [
        ("null site_id", F.col("site_id").isNull()),
        ("null campaign_id", F.col("campaign_id").isNull()),
        ("null timestamp", F.col("timestamp").isNull()),
        ("invalid cost", _bad_number("cost")),
    ]


def request_checks() -> list[tuple[str, Column]]:
    return [
        ("null site_id", F.col("site_id").isNull()),
        ("null date", F.col("date").isNull()),
        ("null requests", F.col("requests").isNull()),
    ]


def revenue_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_rows(raw, revenue_checks())


def cost_split(raw: DataFrame, tz: str = config.BUSINESS_TZ) -> tuple[DataFrame, DataFrame]:
    """Cost rows gain ``local_date``, the calendar day of the timestamp in ``tz``."""
    return split_rows(raw.withColumn("local_date", local_date("timestamp", tz)), cost_checks())


def request_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_rows(raw, request_checks())


def revenue_tagged(raw: DataFrame) -> DataFrame:
    """Every revenue row with its ``reason``: null when valid, else the first failed check."""
    return with_reason(raw, revenue_checks())


def cost_tagged(raw: DataFrame, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """Every cost row with ``local_date`` and its ``reason``."""
    return with_reason(raw.withColumn("local_date", local_date("timestamp", tz)), cost_checks())


def request_tagged(raw: DataFrame) -> DataFrame:
    """Every request row with its ``reason``."""
    return with_reason(raw, request_checks())


def rows_path(out_dir: str) -> str:
    """Folder of the ingested rows, with one folder for valid and one for quarantined rows."""
    return f"{out_dir.rstrip('/')}/rows"


def side_path(out_dir: str, quarantined: bool) -> str:
    """Folder of the valid or of the quarantined rows, partitioned by day."""
    return f"{rows_path(out_dir)}/quarantined={str(quarantined).lower()}"


def _stored_days(spark: SparkSession, path: str, day_column: str) -> set[dt.date]:
    """Days that have a partition under ``path``, taken from the file names."""
    stored = read_if_stored(spark, path)
    found = re.findall(rf"/{day_column}=(\d{{4}}-\d\d-\d\d)/", "\n".join(stored.inputFiles())) if stored else []
    return {dt.date.fromisoformat(day) for day in found}


def write_checked(tagged: DataFrame, out_dir: str, partition_column: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> None:
    """Write valid and quarantined rows in one job, replacing the days that are loaded.

    These are the days from ``start`` to ``end``, whether or not they have rows; a missing
    bound is open.  Without either they are the days present in ``tagged``.
    """
    spark = tagged.sparkSession
    day = F.col(partition_column)
    rows = tagged.withColumn("quarantined", F.col("reason").isNotNull())
    if start:
        rows = rows.where(day >= F.lit(start))
    if end:
        rows = rows.where(day <= F.lit(end))
    before = {side: _stored_days(spark, side_path(out_dir, side), partition_column) for side in (False, True)}
    (
        rows.hint("rebalance", F.col("quarantined"), day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("quarantined", partition_column)
        .parquet(rows_path(out_dir))
    )
    if not any(before.values()):
        return
    written = {(r[0], r[1]) for r in rows.select("quarantined", day).distinct().collect()}
    loaded = {d for _, d in written}
    empty = spark.createDataFrame([], tagged.drop(partition_column).schema)
    for side, days in before.items():
        for d in sorted(days):
            asked = (start or d) <= d <= (end or d) if start or end else d in loaded
            if asked and (side, d) not in written:
                empty.write.mode("overwrite").parquet(f"{side_path(out_dir, side)}/{partition_column}={d}")


def _ingested(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    stored = StructType([*schema.fields, StructField("reason", StringType()), StructField("quarantined", BooleanType())])
    return spark.read.schema(stored).parquet(rows_path(out_dir))


def read_valid(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The table of valid rows, with the columns of ``schema``."""
    return _ingested(spark, out_dir, schema).where(~F.col("quarantined")).select(*schema.names)


def read_quarantine(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The quarantined rows, with the columns of ``schema`` and their ``reason``."""
    return _ingested(spark, out_dir, schema).where("quarantined").select(*schema.names, "reason")


def write_partitioned(rows: DataFrame, path: str, partition_column: str) -> None:
    """Write rows partitioned by day, replacing only the days present in ``rows``.

    Each task writes the days it holds; no shuffle gathers a day into one task,
    so a day holding a large share of the rows is still written in parallel.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )
