"""Read fact tables that live in a remote database, one partition per day.

``spark.read.jdbc`` with one predicate per day makes each day its own task,
so a range of days is read in parallel and each query the database receives
is bounded by one day.  The driver for the database must be on the classpath.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def day_predicates(date_column: str, start: dt.date, end: dt.date) -> list[str]:
    """One ``column = 'YYYY-MM-DD'`` predicate per day of ``start..end``."""
    days = (end - start).days + 1
    return [f"{date_column} = '{start + dt.timedelta(days=i):%Y-%m-%d}'" for i in range(days)]


def read_facts(spark: SparkSession, url: str, table: str, date_column: str, start: dt.date, end: dt.date,
               properties: dict[str, str] | None = None, columns: dict[str, str] | None = None) -> DataFrame:
    """The rows of ``table`` dated ``start..end``, optionally renamed ``{remote: ours}``."""
    df = spark.read.jdbc(url, table, predicates=day_predicates(date_column, start, end),
                         properties=dict(properties or {}))
    if columns:
        df = df.select(*[df[remote].alias(ours) for remote, ours in columns.items()])
    return df
