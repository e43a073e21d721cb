"""Results stay exact when one site holds about a third of all fact rows.

The tables are a copy of the smallest warehouse in which the rows of every
site whose id hashes to 0 modulo 3 are moved to one existing site, so that
site dominates revenue, cost and request rows alike, with many snapshots at
the same instants.  Every job with reference SQL must still equal it.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import TABLES, assert_same
from tests.jobs import job
from yieldwatch.plans import reference_sql, reference_sql_names

FACTS = ["revenue_snapshots", "cost_snapshots", "request_counts"]


@pytest.fixture(scope="module")
def hot_dir(small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot_site"))
    con = duckdb.connect()
    for name in TABLES:
        source = os.path.join(small_dir, f"{name}.parquet")
        target = os.path.join(folder, f"{name}.parquet")
        if name in FACTS:
            hot = f"(SELECT min(site_id) FROM read_parquet('{source}') WHERE site_id > 0)"
            query = (f"SELECT * REPLACE (CASE WHEN hash(site_id) % 3 = 0 THEN {hot} ELSE site_id END AS site_id) "
                     f"FROM read_parquet('{source}')")
        else:
            query = f"SELECT * FROM read_parquet('{source}')"
        con.execute(f"COPY ({query}) TO '{target}' (FORMAT parquet)")
    return folder


def test_one_site_holds_a_third_of_the_rows(hot_dir):
    con = duckdb.connect()
    for name in FACTS:
        path = os.path.join(hot_dir, f"{name}.parquet")
        top, total = con.execute(
            f"SELECT max(n), sum(n) FROM (SELECT count(*) AS n FROM read_parquet('{path}') GROUP BY site_id)"
        ).fetchone()
        assert top * 4 > total, name


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_with_a_hot_site(spark, hot_dir, name):
    assert_same(job(name)(spark, hot_dir), reference_sql(name), hot_dir, ordered=name == "all_sites_report")
