"""Jobs that write: reports, alert files, backfill partitions, ingestion and the visitors table."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import collect, responses
from yieldwatch.plans import ingest_jobs, reports
from yieldwatch.sinks.reports import write_csv, write_report
from yieldwatch.sinks.visitors_table import upsert_site_visitors
from yieldwatch.sources import ingest, tables

DAY = dt.date(2024, 1, 15)


def test_csv_round_trip_and_empty_report(spark, tmp_path):
    rows = spark.createDataFrame([(2, "b"), (1, None)], "id bigint, name string")
    path = write_csv(rows, str(tmp_path / "r"), ["id"])
    back = spark.read.option("header", True).schema("id bigint, name string").csv(path)
    assert collect(back, ["id"]) == [(1, None), (2, "b")]
    empty = rows.where("id > 5")
    assert write_report(empty, str(tmp_path), "none", DAY) is None
    assert not os.path.exists(tmp_path / "none_20240115")
    header_only = write_csv(empty, str(tmp_path / "empty"))
    texts = [open(os.path.join(header_only, f)).read() for f in os.listdir(header_only) if f.endswith(".csv")]
    assert texts == ["id,name\n"]


def test_alert_run_writes_list_and_digest(spark, small_dir, tmp_path):
    out = reports.run_low_revenue_alert(spark, small_dir, str(tmp_path), DAY, mentions=["42"])
    assert out["alert"].endswith("report_date=2024-01-15/sites_cost_pos_lowrev_yday_with_domain.csv")
    stored = spark.read.option("header", True).csv(out["alert"]).count()
    payload = json.loads(spark.read.text(out["digest"]).first()[0])
    assert payload["n_sites"] == stored and payload["mentions"] == ["42"]
    assert len(payload["sample"]) == min(stored, 50)


def test_alert_run_on_a_day_without_sites(spark, small_dir, tmp_path):
    out = reports.run_low_revenue_alert(spark, small_dir, str(tmp_path), dt.date(2023, 6, 1))
    assert out["digest"] is None
    assert spark.read.option("header", True).csv(out["alert"]).count() == 0


def test_backfill_resumes_and_reruns_one_day(spark, small_dir, tmp_path):
    out = str(tmp_path)
    first = reports.run_alert_backfill(spark, small_dir, out, dt.date(2024, 1, 10), dt.date(2024, 1, 12))
    assert first["days"] == [dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 12)]
    again = reports.run_alert_backfill(spark, small_dir, out, dt.date(2024, 1, 10), dt.date(2024, 1, 13))
    assert again["days"] == [dt.date(2024, 1, 13)]
    table = spark.read.parquet(first["alert"])
    before = table.where("report_date = '2024-01-11'").count()
    rerun = reports.run_alert_backfill(spark, small_dir, out, dt.date(2024, 1, 11), dt.date(2024, 1, 11),
                                       resume=False)
    assert rerun["days"] == [dt.date(2024, 1, 11)]
    table = spark.read.parquet(first["alert"])
    assert table.where("report_date = '2024-01-11'").count() == before
    assert set(r.report_date for r in table.select("report_date").distinct().collect()) <= {
        dt.date(2024, 1, d) for d in (10, 11, 12, 13)}
    # With a threshold no site meets, the rerun day is replaced by an empty partition.
    reports.run_alert_backfill(spark, small_dir, out, dt.date(2024, 1, 11), dt.date(2024, 1, 11),
                               resume=False, max_revenue=-1e18)
    table = spark.read.parquet(first["alert"])
    assert table.where("report_date = '2024-01-11'").count() == 0
    assert table.where("report_date = '2024-01-12'").count() > 0


def test_request_reports_write_dated_files(spark, small_dir, tmp_path):
    out = reports.run_all_sites_report(spark, small_dir, str(tmp_path), DAY, DAY)
    assert out["report"].endswith("all_sites_requests_20240115")
    assert spark.read.parquet(out["bands"]).count() == 5
    top = reports.run_top_sites_report(spark, small_dir, str(tmp_path), DAY, DAY)
    assert top["report"].endswith("top10_sites_requests_20240115")
    with pytest.raises(ValueError):
        reports.run_selected_sites_report(spark, small_dir, str(tmp_path), DAY, DAY, [10_000])
    visitors_out = reports.run_visitors_report(spark, small_dir, str(tmp_path), DAY)
    header = spark.read.option("header", True).csv(visitors_out["report"]).columns
    assert header == ["domain", "date", "visitors"]
    traffic_out = reports.run_traffic_report(spark, small_dir, str(tmp_path), DAY, DAY, selection=[1, 2])
    assert traffic_out["report"].endswith("requests_vs_visitors_selected_20240115")


def test_ingest_quarantines_and_replaces_only_reloaded_days(spark, odd_dir, tmp_path):
    from yieldwatch import schemas
    out = str(tmp_path)
    schema = schemas.REQUEST_COUNTS
    valid = ingest_jobs.ingest_request_counts(spark, odd_dir, out)
    raw = tables.request_counts(spark, odd_dir)
    bad = ingest.read_quarantine(spark, out, schema)
    assert valid.count() + bad.count() == raw.count()
    assert bad.count() > 0
    assert valid.columns == raw.columns
    # Reload one day from a smaller input: only that day changes.
    one_day = raw.where("date = '2024-01-15'").limit(3)
    ingest.write_checked(ingest.request_tagged(one_day), out, "date")
    after = ingest.read_valid(spark, out, schema)
    good, _ = ingest.request_split(one_day)
    assert after.where("date = '2024-01-15'").count() == good.count()
    assert after.where("date = '2024-01-16'").count() == valid.where("date = '2024-01-16'").count()
    # A reload whose rows are all invalid empties the day's table and replaces its quarantine.
    broken = raw.where("date = '2024-01-16'").withColumn("requests", F.lit(None).cast("bigint"))
    assert broken.count() > 0
    ingest.write_checked(ingest.request_tagged(broken), out, "date")
    assert ingest.read_valid(spark, out, schema).where("date = '2024-01-16'").count() == 0
    quarantined = ingest.read_quarantine(spark, out, schema).where("date = '2024-01-16'")
    assert quarantined.count() == broken.count()
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"null requests", "null site_id"}
    # A reload whose rows are all valid empties the day's quarantine.
    fixed = raw.where("date = '2024-01-16' and requests is not null and site_id is not null")
    ingest.write_checked(ingest.request_tagged(fixed), out, "date")
    assert ingest.read_quarantine(spark, out, schema).where("date = '2024-01-16'").count() == 0
    assert ingest.read_valid(spark, out, schema).where("date = '2024-01-16'").count() == fixed.count()


def test_ingest_of_a_range_replaces_its_days_in_a_table_of_valid_rows(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    valid = ingest_jobs.ingest_revenue_snapshots(spark, odd_dir, out)
    plain = spark.read.parquet(ingest.side_path(out, quarantined=False))
    assert plain.count() == valid.count() < tables.revenue_snapshots(spark, odd_dir).count()
    before = {r.date: r["count"] for r in valid.groupBy("date").count().collect()}
    # The source has lost all rows of two days; only a load of these days empties them.
    lost = [dt.date(2024, 1, 15), dt.date(2024, 1, 16)]
    source = tables.revenue_snapshots(spark, odd_dir).where(~F.col("date").isin(lost))
    ingest.write_checked(ingest.revenue_tagged(source), out, "date", lost[0], lost[1])
    after = spark.read.parquet(ingest.side_path(out, quarantined=False)).groupBy("date").count().collect()
    assert {r.date: r["count"] for r in after} == {d: n for d, n in before.items() if d not in lost}


def test_cost_ingest_adds_the_local_day(spark, tmp_path):
    from tests.rows import ts
    from yieldwatch import schemas
    rows = spark.createDataFrame([
        (1, 10, ts("2024-01-16 02:30:00"), 1.0),
        (1, 10, ts("2024-01-16 03:00:00"), float("nan")),
        (None, 10, ts("2024-01-16 03:00:00"), 1.0),
    ], schemas.COST_SNAPSHOTS)
    good, bad = ingest.cost_split(rows)
    assert [r.local_date for r in good.collect()] == [dt.date(2024, 1, 15)]
    assert sorted(r.reason for r in bad.collect()) == ["invalid cost", "null site_id"]


def _day_response(rid, domain, day, fetched, status, visitors):
    body = json.dumps({"results": [{"date": day, "visitors": visitors}]}) if status == 200 else "oops"
    return (rid, domain, "day", day, day, fetched, status, body)


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    a = responses(spark, [_day_response(1, "a.example", "2024-01-15", "2024-01-16 10:00:00", 200, 5),
                          _day_response(2, "b.example", "2024-01-15", "2024-01-16 10:00:00", 200, 7)])
    b = responses(spark, [_day_response(3, "a.example", "2024-01-15", "2024-01-16 12:00:00", 200, 9),
                          _day_response(4, "b.example", "2024-01-15", "2024-01-16 13:00:00", 503, 0),
                          _day_response(5, "a.example", "2024-01-16", "2024-01-17 10:00:00", 200, 1)])
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    upsert_site_visitors(spark, one, a)
    upsert_site_visitors(spark, one, b)
    upsert_site_visitors(spark, one, b)
    upsert_site_visitors(spark, two, b)
    final = upsert_site_visitors(spark, two, a)
    first = collect(upsert_site_visitors(spark, one, a).select("domain", "date", "visitors", "response_id"),
                    ["domain", "date"])
    second = collect(final.select("domain", "date", "visitors", "response_id"), ["domain", "date"])
    assert first == second == [
        ("a.example", dt.date(2024, 1, 15), 9, 3),
        ("a.example", dt.date(2024, 1, 16), 1, 5),
        ("b.example", dt.date(2024, 1, 15), 7, 2),
    ]


def test_profile_tables_writes_every_part(spark, small_dir, tmp_path):
    from yieldwatch.plans import warehouse_jobs
    profile = warehouse_jobs.profile_tables(spark, small_dir, str(tmp_path), expected=[
        "revenue_snapshots", "missing_table"])
    assert profile.count() == 44
    counts = {r.table_name: (r.expected, r.present) for r in
              spark.read.parquet(str(tmp_path / "table_row_counts")).collect()}
    assert counts["missing_table"] == (True, False)
    unreadable = {r.table_name for r in spark.read.parquet(str(tmp_path / "unreadable_tables")).collect()}
    assert "missing_table" in unreadable
    for part in ["column_profile", "table_preview", "column_search", "column_matches_by_table"]:
        assert pq.read_table(str(tmp_path / part)).num_rows > 0


def test_a_single_bound_loads_the_days_on_its_side_only(spark, tmp_path):
    from tests.rows import requests
    out = str(tmp_path)
    days = ["2024-01-14", "2024-01-15", "2024-01-16"]
    ingest.write_checked(ingest.request_tagged(requests(spark, [(1, "a", day, 5) for day in days])), out, "date")
    later = ingest.request_tagged(requests(spark, [(1, "a", day, 7) for day in days[:2]]))
    ingest.write_checked(later, out, "date", start=dt.date(2024, 1, 15))
    from yieldwatch import schemas
    stored = ingest.read_valid(spark, out, schemas.REQUEST_COUNTS)
    assert {(str(r.date), r.requests) for r in stored.collect()} == {("2024-01-14", 5), ("2024-01-15", 7)}
