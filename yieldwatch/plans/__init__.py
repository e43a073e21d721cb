"""Jobs: each reads a warehouse folder and runs one operator chain with its defaults.

A job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The report
day and range default to the values in :mod:`yieldwatch.config`; callers pass
their own as keyword arguments.  Beside each job lies ``<job>.sql``, the same
result written as plain SQL over the raw tables, which the tests run on
DuckDB to check the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL file that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
