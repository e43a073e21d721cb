"""The daily report run, stale reports, resumable fetches and daily sketches."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.rows import collect, d, registry_pages, requests, responses
from tests.test_fetch import FakeService
from yieldwatch.operators import requests as request_reports
from yieldwatch.operators import sketches
from yieldwatch.plans import alert_jobs, reports, request_jobs, visitor_jobs
from yieldwatch.sinks.reports import write_report_set
from yieldwatch.sources import fetch, tables
from yieldwatch.sources.tables import read_if_stored, table_path

FIRST, LAST = d("2024-01-14"), d("2024-01-16")


def files(folder):
    """Data files below ``folder`` by relative path, with their text."""
    found = {}
    for place, _, names in os.walk(folder):
        for name in names:
            if not name.startswith((".", "_")):
                with open(os.path.join(place, name)) as f:
                    found.setdefault(os.path.relpath(place, folder), []).append(f.read())
    return {k: sorted(v) for k, v in found.items()}


@pytest.fixture
def warehouse(small_dir, tmp_path):
    """A copy of the smallest tables that a test may change."""
    folder = str(tmp_path / "tables")
    shutil.copytree(small_dir, folder)
    os.chmod(folder, 0o755)
    return folder


def test_a_day_alone_equals_the_day_in_a_range(spark, small_dir, tmp_path):
    whole, single = str(tmp_path / "range"), str(tmp_path / "day")
    rows = collect(reports.daily_report_run(spark, small_dir, whole, FIRST, LAST), ["report_date", "report"])
    assert len(rows) == 12 and all(written == (n > 0 or name == "low_revenue_alert") for _, name, n, written in rows)
    alone = collect(reports.daily_report_run(spark, small_dir, single, LAST, LAST), ["report_date", "report"])
    assert alone == [r for r in rows if r[0] == LAST]
    day_files = {k: v for k, v in files(whole).items() if str(LAST) in k}
    assert {k: "".join(v).replace("\n", "") for k, v in day_files.items()} == {
        k: "".join(v).replace("\n", "") for k, v in files(single).items()}
    before = files(whole)
    reports.daily_report_run(spark, small_dir, whole, LAST, LAST)
    assert files(whole) == before
    alert = alert_jobs.low_revenue_alert(spark, small_dir, LAST)
    assert dict((r[1], r[2]) for r in alone)["low_revenue_alert"] == alert.count()


def test_emptied_reports_leave_no_file_and_the_alert_a_header(spark, small_dir, warehouse, tmp_path):
    out = str(tmp_path / "out")
    reports.daily_report_run(spark, warehouse, out, FIRST, LAST)
    for name in ("request_counts", "cost_snapshots"):
        path = table_path(warehouse, name)
        kept = tables.read_table(spark, small_dir, name)
        day = F.col("date") if name == "request_counts" else F.date_sub(F.to_date("timestamp"), 0)
        kept = kept.where(~day.between(F.lit(LAST), F.lit(LAST + dt.timedelta(days=1))))
        os.chmod(path, 0o644)
        os.rename(path, f"{path}.old")
        kept.write.parquet(path)
    rows = {r.report: (r.n_rows, r.written) for r in reports.daily_report_run(spark, warehouse, out, LAST, LAST).collect()}
    assert rows["all_sites_report"] == rows["traffic_report"] == (0, False)
    left = files(out)
    assert f"all_sites_report/report_date={LAST}" not in left and f"all_sites_report/report_date={FIRST}" in left
    if rows["low_revenue_alert"][0] == 0:
        assert left[f"low_revenue_alert/report_date={LAST}"] == ["site_id,domain,cost,revenue\n"]


def test_unusable_visitor_data_stops_only_its_reports(spark, warehouse, tmp_path):
    path = table_path(warehouse, "visitor_responses")
    os.chmod(path, 0o644)
    with open(path, "wb") as f:
        f.write(b"made up for the test: no Parquet file")
    rows = {r.report: r for r in reports.daily_report_run(spark, warehouse, str(tmp_path / "out"), LAST, LAST).collect()}
    assert rows["low_revenue_alert"].written and rows["all_sites_report"].written
    assert (rows["visitors_report"].n_rows, rows["visitors_report"].written) == (None, False)


def test_a_report_that_became_empty_is_cleared_with_its_side_tables(spark, tmp_path):
    rows = request_reports.requests_by_day(requests(spark, [(1, "a", "2024-01-15", 5)]), FIRST, LAST)
    out, sides = str(tmp_path), {"summary": request_reports.request_summary(request_reports.pairs_from_daily(rows))}
    assert write_report_set(rows, out, "r", LAST, ["site_id"], sides)["summary"]
    write_report_set(rows, out, "r", FIRST, ["site_id"], sides)
    assert write_report_set(rows.limit(0), out, "r", LAST, ["site_id"], sides) == {"report": None}
    assert set(files_only(out)) == {"r_20240114", "r_20240114_summary"}


def files_only(folder):
    """Folders directly below ``folder`` that hold a data file."""
    return [x for x in os.listdir(folder) if any(not n.startswith((".", "_")) for _, _, ns in os.walk(os.path.join(folder, x)) for n in ns)]


def test_an_emptied_alert_drops_its_old_digest(spark, small_dir, tmp_path):
    out = str(tmp_path)
    assert reports.run_low_revenue_alert(spark, small_dir, out, LAST)["digest"]
    assert reports.run_low_revenue_alert(spark, small_dir, out, LAST, max_revenue=-1e9)["digest"] is None
    assert not [k for k in files(out) if k.endswith("digest")]


class CountingService(FakeService):
    """The made-up service, noting each call in a file."""

    def __init__(self, log):
        self.log = log

    def __call__(self, domain, *rest):
        with open(self.log, "a") as f:
            f.write(f"{domain} {rest[1]}\n")
        return super().__call__(domain, *rest)


def test_a_stopped_fetch_goes_on_without_asking_twice(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetch, "FIRST_WAIT_SECONDS", 0.0)
    calls, path = str(tmp_path / "calls"), str(tmp_path / "stored")
    sites = spark.createDataFrame([(f"{i}.example",) for i in range(7)] + [(None,), ("1.example",)], "domain string")

    def service():
        return CountingService(calls)

    first = fetch.fetch_missing(fetch.day_requests(sites.limit(3), LAST), service, path, 1e6, 2)
    assert first.count() == 3
    stored = fetch.fetch_missing(fetch.day_requests(sites, LAST), service, path, 1e6, 2, wave=3)
    assert stored.count() == stored.select("domain").distinct().count() == 7
    assert len(open(calls).read().splitlines()) == 7


def test_a_busy_service_is_asked_again_after_growing_pauses():
    import pandas as pd

    class Clock:
        now = 0.0
        pauses = []

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.pauses.append(seconds)
            self.now += seconds

    batch = pd.DataFrame({"domain": ["busy.example"], "period": ["day"], "date_from": [LAST], "date_to": [LAST]})
    rows = next(fetch._fetch_partitions(FakeService, 0.5, Clock(), fetch.MAX_ATTEMPTS)(iter([batch])))
    assert list(rows.status) == [429] * fetch.MAX_ATTEMPTS and Clock.pauses == [1.0, 2.0, 4.0]


def test_refresh_repeats_nothing_and_loses_nothing(spark, tmp_path):
    calls, store, folder = str(tmp_path / "calls"), str(tmp_path / "store"), str(tmp_path / "tables")
    registry_pages(spark, ['[{"domain":"a.example"},{"domain":"down.example"}]']).write.parquet(table_path(folder, "registry_pages"))
    responses(spark, [(1, "a.example", "day", str(LAST), str(LAST), "2024-01-17 05:00:00", 200,
                       '{"results":[{"date":"2024-01-16","visitors":70}]}')]).write.parquet(table_path(folder, "visitor_responses"))

    def run(name):
        table = visitor_jobs.refresh_visitors(spark, folder, lambda: CountingService(calls), d("2024-01-15"), LAST, store, name, 1e6)
        return collect(table.select("domain", "date", "visitors"), ["domain", "date"])

    merged = [("a.example", d("2024-01-15"), 9), ("a.example", LAST, 70)]
    asked = ["a.example 2024-01-15", "down.example 2024-01-15", "down.example 2024-01-16"]
    assert run("a") == merged and sorted(open(calls).read().splitlines()) == asked
    # The same run asks nothing again; a new one repeats what failed.
    assert run("a") == merged and len(open(calls).read().splitlines()) == 3
    assert run("b") == merged and sorted(open(calls).read().splitlines()) == sorted(asked + asked[1:])


def test_sketches_answer_ranges_within_five_percent(spark, small_dir, data_root, tmp_path):
    folder, path = os.path.join(data_root, "sf0.01"), str(tmp_path / "days")
    rows = collect(request_jobs.daily_distinct_sketches(spark, folder, table_path=path), ["start_date", "end_date"])
    counts = tables.request_counts(spark, folder).where("requests > 0").toPandas()
    assert len(rows) == 2 * counts.date.nunique()
    for start, end, sites, domains, total in rows[::7]:
        part = counts[(counts.date >= start) & (counts.date <= end)]
        assert abs(sites - part.site_id.nunique()) <= 0.05 * part.site_id.nunique()
        assert abs(domains - part.domain.nunique()) <= 0.05 * part.domain.nunique()
        assert total == part.requests.sum()
    nothing = request_jobs.daily_distinct_sketches(spark, folder, d("2020-01-01"), d("2020-01-31"), path)
    assert collect(nothing) == [(d("2020-01-01"), d("2020-01-31"), 0, 0, 0)]


def test_a_reloaded_day_replaces_only_its_summary(spark, tmp_path):
    from yieldwatch.sources.ingest import write_partitioned
    path = str(tmp_path / "days")
    write_partitioned(sketches.daily_summaries(requests(spark, [(1, "", "2024-01-14", 5), (2, "b", "2024-01-15", 5)])), path, "date")
    write_partitioned(sketches.daily_summaries(requests(spark, [(3, "c", "2024-01-15", 7)])), path, "date")
    stored = read_if_stored(spark, path)
    both = sketches.distinct_counts(stored, sketches.single_range(stored, FIRST, LAST))
    assert collect(both) == [(FIRST, LAST, 2, 2, 12)]
