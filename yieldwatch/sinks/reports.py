"""CSV reports, written as Spark output folders.

A report is written once, sorted, by the executors that hold its rows; Spark's
range partitioning for the sort keeps the part files in report order, so no
single task has to gather the whole report.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def dated_name(prefix: str, day: dt.date) -> str:
    """``prefix_YYYYMMDD``, the report name for a day."""
    return f"{prefix}_{day:%Y%m%d}"


# Spaces around a domain belong to it, and an empty domain isn't a missing one.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "emptyValue": '""', "nullValue": ""}


def write_csv(rows: DataFrame, path: str, order=None) -> str:
    """Write rows with a header, replacing the folder; an empty result gives a header-only file."""
    if order:
        rows = rows.orderBy(*order)
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_csv_partitions(rows: DataFrame, path: str, header: bool = True) -> None:
    """Write rows as one CSV folder per ``report_date``, replacing only the days present in ``rows``."""
    rows.write.mode("overwrite").options(**CSV_OPTIONS | {"header": header}).option(
        "partitionOverwriteMode", "dynamic").partitionBy("report_date").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of :func:`write_csv`, values unchanged except that a missing text comes back empty."""
    return spark.read.schema(schema).options(**CSV_OPTIONS | {"emptyValue": "", "nullValue": "\\N"}).csv(path)


def clear_output(spark: SparkSession, path: str) -> None:
    """Leave no rows of an earlier run in the output folder ``path``: overwrite it with nothing.

    Such a folder belongs to one report and day; where there is none, nothing happens.
    """
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    # Without rows a partitioned write makes no file, not even one with a header.
    nothing = spark.createDataFrame([], "part string, value string")
    nothing.write.mode("overwrite").options(
        partitionOverwriteMode="static", **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ).partitionBy("part").text(path)


def write_report(rows: DataFrame, out_dir: str, prefix: str, day: dt.date, order=None) -> str | None:
    """Write a dated CSV report; returns its path.

    Without rows there is no report: what an earlier run of the same day wrote is cleared, and the result is None.
    """
    path = os.path.join(out_dir, dated_name(prefix, day))
    if rows.isEmpty():
        return clear_output(rows.sparkSession, path)
    return write_csv(rows, path, order)


def write_report_set(rows: DataFrame, out_dir: str, prefix: str, day: dt.date, order: list,
                     sides: dict[str, DataFrame]) -> dict[str, str | None]:
    """A dated report with its side tables, all written or all cleared; returns their paths."""
    report = write_report(rows, out_dir, prefix, day, order)
    paths = {name: os.path.join(out_dir, f"{dated_name(prefix, day)}_{name}") for name in sides}
    if report is None:
        for path in paths.values():
            clear_output(rows.sparkSession, path)
        return {"report": None}
    return {"report": report} | {name: write_table(sides[name], path) for name, path in paths.items()}


def write_table(rows: DataFrame, path: str) -> str:
    """Write a side output (summary, ranking, bands) as a Parquet table."""
    rows.write.mode("overwrite").parquet(path)
    return path
