"""Helpers that compare a Spark result with the same query run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "revenue_snapshots",
    "cost_snapshots",
    "campaign_stats",
    "request_counts",
    "registry_pages",
    "visitor_responses",
    "catalog_columns",
]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = []
    for row in df.toLocalIterator():
        values = []
        for v in row:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # Spark returns naive datetimes in the local zone of the Python process.
                v = v.astimezone(dt.timezone.utc)
            values.append(v)
        rows.append(tuple(values))
    return list(df.columns), rows


def _key(v):
    if isinstance(v, float):
        return (False, "float", round(v, 4))
    if isinstance(v, tuple):
        return (False, "tuple", tuple(_key(x) for x in v))
    return (v is None, str(type(v)), v if v is not None else 0)


def sort_key(row):
    return tuple(_key(v) for v in row)


def close(a, b) -> bool:
    """Equal values, floats within a relative and absolute 1e-9 (summation order differs)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, folder: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = [tuple(_norm(v) for v in r) for r in s_rows]
    right = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        left = sorted(left, key=sort_key)
        right = sorted(right, key=sort_key)
    assert len(left) == len(right), (len(left), len(right))
    mismatches = [(a, b) for a, b in zip(left, right) if not close(a, b)]
    assert not mismatches, mismatches[:5]
