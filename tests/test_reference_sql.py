"""Every job with a reference SQL file returns what that SQL returns on DuckDB.

The SQL is written independently of the Spark plan (self-joins and window
functions instead of two-level aggregation), over the raw tables, so it checks
the snapshot, day and JSON rules end to end.  The odd tables add nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.jobs import job
from yieldwatch.plans import reference_sql, reference_sql_names

NAMES = reference_sql_names()
ORDERED = {"all_sites_report"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    df = job(name)(spark, tables_dir)
    assert_same(df, reference_sql(name), tables_dir, ordered=name in ORDERED)


def test_every_reference_sql_has_a_job():
    for name in NAMES:
        assert callable(job(name))
