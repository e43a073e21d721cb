"""Site families, the domain map, and the warehouse profile."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.rows import collect, requests, revenue
from yieldwatch.operators import approx, domains, profiling
from yieldwatch.operators import requests as req_ops
from yieldwatch.sources import tables


def components(edges):
    """Brute-force connected components of a site-domain edge list."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for site, dom in edges:
        a, b = find(("s", site)), find(("d", dom))
        if a != b:
            parent[a] = b
    groups = {}
    for site, _ in edges:
        groups.setdefault(find(("s", site)), set()).add(site)
    return {site: min(g) for g in groups.values() for site in g}


def test_site_families_follow_chains(spark):
    # A chain 1-a-2-b-3-c-4, a pair 10-x-11, a loner 20, and ignored null and empty domains.
    rev = revenue(spark, [
        (1, "a", "2024-01-15 01:00:00", "2024-01-15", 1.0), (2, "a", "2024-01-15 01:00:00", "2024-01-15", 1.0),
        (2, "b", "2024-01-15 01:00:00", "2024-01-15", 1.0), (10, "x", "2024-01-15 01:00:00", "2024-01-15", 1.0),
        (20, "y", "2024-01-15 01:00:00", "2024-01-15", 1.0), (30, None, "2024-01-15 01:00:00", "2024-01-15", 1.0),
    ])
    req = requests(spark, [(3, "b", "2024-01-15", 1), (3, "c", "2024-01-15", 1), (4, "c", "2024-01-15", 0),
                           (11, "x", "2024-01-15", 1), (30, "", "2024-01-15", 1), (31, "", "2024-01-15", 1)])
    got = {r.site_id: (r.group_id, r.n_sites, r.n_domains) for r in domains.shared_domain_groups(rev, req).collect()}
    edges = [(1, "a"), (2, "a"), (2, "b"), (10, "x"), (20, "y"), (3, "b"), (3, "c"), (4, "c"), (11, "x")]
    expected = components(edges)
    assert {s: g for s, (g, _, _) in got.items()} == expected
    assert got[4] == (1, 4, 3) and got[11] == (10, 2, 1) and got[20] == (20, 1, 1)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_site_families_on_random_graphs(spark, seed):
    # Random sparse graphs, with large site ids, long paths and many small components.
    rng = random.Random(seed)
    sites = [rng.randrange(1, 2**62) for _ in range(60)]
    edges = sorted({(rng.choice(sites), f"d{rng.randrange(45)}") for _ in range(70)})
    req = requests(spark, [(site, dom, "2024-01-15", 1) for site, dom in edges])
    rev = revenue(spark, [])
    got = {r.site_id: r.group_id for r in domains.shared_domain_groups(rev, req).collect()}
    assert got == components(edges)


def test_site_families_on_stored_tables(spark, small_dir):
    rev, req = tables.revenue_snapshots(spark, small_dir), tables.request_counts(spark, small_dir)
    edges = [tuple(r) for r in domains.site_domain_edges(rev, req).collect()]
    got = {r.site_id: r.group_id for r in domains.shared_domain_groups(rev, req).collect()}
    assert got == components(edges)


def test_shared_domains_list_sites(spark):
    rev = revenue(spark, [(2, "s", "2024-01-15 01:00:00", "2024-01-15", 1.0)])
    req = requests(spark, [(1, "s", "2024-01-15", 1), (1, "s", "2024-01-16", 1), (3, "t", "2024-01-15", 1)])
    assert collect(domains.shared_domains(rev, req)) == [("s", 2, [1, 2])]


def test_preview_marks_nulls_and_shortens_strings(spark):
    df = spark.createDataFrame([(1, None, "x" * 25, "ção-" * 6)], "a int, b string, c string, d string")
    line = profiling.table_preview(df, "t").first().line
    assert line == "1 | NULL | " + "x" * 17 + "... | " + ("ção-" * 6)[:17] + "..."


def test_column_search_ignores_ascii_case_only(spark):
    catalog = spark.createDataFrame([
        ("t", "BidRequests", "UInt32", None), ("t", "http_request_count", "UInt32", ""),
        ("u", "ＲＥＱＵＥＳＴ_note", "String", None), ("u", "other", "String", None),
    ], "table_name string, column_name string, data_type string, comment string")
    found = collect(profiling.column_search(catalog), ["column_name"])
    assert [r[1] for r in found] == ["BidRequests", "http_request_count"]
    assert collect(profiling.column_matches_by_table(profiling.column_search(catalog))) == [
        ("t", 2, ["BidRequests", "http_request_count"])]


def test_approximate_quantiles_are_close(spark, data_root):
    import os
    req = tables.request_counts(spark, os.path.join(data_root, "sf0.01"))
    pairs = req_ops.requests_by_site(req, dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    values = sorted(r.total_requests for r in pairs.collect())
    n = len(values)
    for row in req_ops.approx_request_quantiles(pairs).collect():
        assert row.n_values == n
        positions = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert any(abs(p - row.quantile * n) <= 0.01 * n + 1 for p in positions)


def test_approximate_distinct_counts_are_close(spark, odd_dir):
    rev = tables.revenue_snapshots(spark, odd_dir)
    exact = {r.date: (r.sites, r.domains, r.n) for r in rev.groupBy("date").agg(
        {"site_id": "approx_count_distinct"}).select("date").join(
        rev.groupBy("date").agg(
            __import__("pyspark.sql.functions", fromlist=["x"]).count_distinct("site_id").alias("sites"),
            __import__("pyspark.sql.functions", fromlist=["x"]).count_distinct("domain").alias("domains"),
            __import__("pyspark.sql.functions", fromlist=["x"]).count("*").alias("n")), "date").collect()}
    for r in approx.approx_daily_distinct_counts(rev).collect():
        sites, doms, n = exact[r.date]
        assert abs(r.approx_sites - sites) <= 0.05 * sites
        assert abs(r.approx_domains - doms) <= 0.05 * doms
        assert r.n_rows == n
