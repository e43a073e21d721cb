"""Streams give the batch answer whatever the arrival order, across restarts."""

from __future__ import annotations

import os

import pytest

from tests.compare import spark_rows
from yieldwatch.operators import alerts, requests as req_ops, visitors
from yieldwatch.sources import tables
from yieldwatch.streaming import jobs


def land_in_pieces(df, folder: str, prefix: str, pieces: int, seed: int):
    """Write ``df`` as ``pieces`` files in shuffled order; returns their paths in landing order."""
    paths = []
    for i, part in enumerate(df.randomSplit([1.0] * pieces, seed=seed)):
        path = os.path.join(folder, f"{prefix}-{i:02d}.parquet")
        part.coalesce(1).write.mode("overwrite").parquet(path + ".dir")
        paths.append(path)
    return paths


def move_files(folder: str, paths: list[str]):
    """Make staged pieces visible in the landing folder."""
    for path in paths:
        staged = path + ".dir"
        part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.replace(os.path.join(staged, part), os.path.join(folder, os.path.basename(path)))


def sorted_rows(df):
    return sorted(spark_rows(df)[1], key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture()
def folders(tmp_path):
    staging, landing, state = tmp_path / "staging", tmp_path / "landing", tmp_path / "state"
    for f in (staging, landing):
        f.mkdir()
    return str(staging), str(landing), str(state)


def test_request_totals_survive_restart_and_late_days(spark, odd_dir, folders):
    staging, landing, state = folders
    raw = tables.request_counts(spark, odd_dir)
    # Old dates arrive last: the second batch of files holds the early days.
    late = raw.where("date < '2024-01-10'")
    early = raw.where("date >= '2024-01-10'")
    first = land_in_pieces(early, staging, "a", 3, seed=1)
    second = land_in_pieces(late, staging, "b", 2, seed=2)
    move_files(landing, first)
    jobs.streaming_request_totals(spark, landing, state, max_files_per_trigger=1)
    move_files(landing, second)
    result = jobs.streaming_request_totals(spark, landing, state, max_files_per_trigger=1)
    again = jobs.streaming_request_totals(spark, landing, state)
    expected = raw.where("requests > 0").groupBy("site_id", "date", "domain").sum("requests")
    assert sorted_rows(result) == sorted_rows(expected) == sorted_rows(again)


def test_streamed_visitors_equal_the_batch_table(spark, small_dir, folders):
    staging, landing, state = folders
    raw = tables.visitor_responses(spark, small_dir)
    move_files(landing, land_in_pieces(raw, staging, "r", 3, seed=3))
    result = jobs.streaming_site_visitors(spark, landing, state, max_files_per_trigger=1)
    expected = visitors.daily_site_visitors(raw).drop("fetched_at")
    assert sorted_rows(result) == sorted_rows(expected)


def test_streamed_alert_takes_late_snapshots(spark, small_dir, folders):
    staging, landing, state = folders
    rev = tables.revenue_snapshots(spark, small_dir)
    cost = tables.cost_snapshots(spark, small_dir)
    # The newest half of every table arrives first, the older snapshots afterwards.
    move_files(landing, land_in_pieces(rev.where("timestamp >= '2024-01-20'"), staging, "revenue-a", 2, seed=4))
    move_files(landing, land_in_pieces(cost.where("timestamp >= '2024-01-20'"), staging, "cost-a", 2, seed=5))
    jobs.streaming_low_revenue_alert(spark, landing, state)
    move_files(landing, land_in_pieces(rev.where("timestamp < '2024-01-20'"), staging, "revenue-b", 2, seed=6))
    move_files(landing, land_in_pieces(cost.where("timestamp < '2024-01-20'"), staging, "cost-b", 2, seed=7))
    result = jobs.streaming_low_revenue_alert(spark, landing, state)
    import datetime as dt
    batch = alerts.alert_backfill(cost, rev, dt.date(2023, 12, 30), dt.date(2024, 3, 3))
    assert sorted_rows(result) == sorted_rows(batch)


def test_batch_request_totals_match_streaming_shape(spark, small_dir):
    import datetime as dt
    raw = tables.request_counts(spark, small_dir)
    daily = req_ops.requests_by_day(raw, dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    assert daily.columns == list(jobs.REQUEST_TOTALS.names)


def test_compacted_changelog_gives_the_same_table(spark, odd_dir, folders):
    from yieldwatch.streaming.changelog import compact, current_table
    staging, landing, state = folders
    raw = tables.request_counts(spark, odd_dir)
    move_files(landing, land_in_pieces(raw, staging, "a", 4, seed=11))
    before = jobs.streaming_request_totals(spark, landing, state, max_files_per_trigger=1)
    expected = sorted_rows(before)
    keys = ["site_id", "date", "domain"]
    assert compact(spark, state, "request_totals", keys, jobs.REQUEST_TOTALS, every=1) == 3
    assert sorted_rows(current_table(spark, state, "request_totals", keys, jobs.REQUEST_TOTALS)) == expected
    # Later batches are read on top of the snapshot.
    move_files(landing, land_in_pieces(raw.limit(50), staging, "b", 1, seed=12))
    after = jobs.streaming_request_totals(spark, landing, state)
    batch = raw.unionByName(raw.limit(50)).where("requests > 0").groupBy("site_id", "date", "domain").sum("requests")
    assert sorted_rows(after) == sorted_rows(batch)
