"""What daily runs rely on: one day equals that day of a range, texts survive CSV, failed reads fail the job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.rows import d, registry_pages, responses, revenue
from yieldwatch.operators import breakdowns, profitability, visitors
from yieldwatch.sinks.reports import read_csv, write_csv
from yieldwatch.sinks.visitors_table import upsert_site_visitors
from yieldwatch.sources import tables

START, END = dt.date(2024, 1, 1), dt.date(2024, 2, 29)


@pytest.mark.parametrize("name", ["revenue_anomalies", "site_margin_trend", "site_domain_changes"])
def test_a_day_alone_equals_that_day_of_the_range(spark, small_dir, name):
    revenue, costs = tables.revenue_snapshots(spark, small_dir), tables.cost_snapshots(spark, small_dir)
    run = {"revenue_anomalies": lambda *r: profitability.revenue_anomalies(costs, revenue, *r),
           "site_margin_trend": lambda *r: profitability.site_margin_trend(costs, revenue, *r),
           "site_domain_changes": lambda *r: breakdowns.site_domain_changes(revenue, *r)}[name]
    everything = run(START, END)
    day = everything.agg(F.max("date")).first()[0]
    assert day > START
    rounded = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in spark_rows(df)[1])
    assert rounded(run(day, day)) == rounded(everything.where(F.col("date") == F.lit(day)))


def test_a_domain_change_after_a_long_pause_counts_within_the_range(spark):
    rows = [(1, "a.example", "2024-01-05 10:00:00", "2024-01-05", 5.0), (1, "b.example", "2024-06-05 10:00:00", "2024-06-05", 5.0)]
    found = breakdowns.site_domain_changes(revenue(spark, rows), d("2024-01-01"), d("2024-12-31"))
    assert [(r.previous_domain, r.domain) for r in found.collect()] == [("a.example", "b.example")]


def test_domains_survive_csv(spark, tmp_path):
    rows = [(1, " a.example"), (2, "b.example "), (3, ""), (4, 'c,"d"')]
    table = spark.createDataFrame(rows, "site_id long, domain string")
    path = write_csv(table, str(tmp_path / "report"))
    assert sorted(map(tuple, read_csv(spark, path, table.schema).collect())) == rows


def test_a_missing_column_is_an_error(spark, small_dir, tmp_path):
    rows = tables.revenue_snapshots(spark, small_dir).limit(5).withColumnRenamed("revenue_micros", "revenue")
    rows.write.parquet(str(tmp_path / "revenue_snapshots.parquet"))
    with pytest.raises(ValueError, match="revenue_micros"):
        tables.revenue_snapshots(spark, str(tmp_path))


def test_a_failed_read_leaves_the_visitors_table_alone(spark, small_dir, tmp_path, monkeypatch):
    responses, path = tables.visitor_responses(spark, small_dir), str(tmp_path / "visitors")
    upsert_site_visitors(spark, path, responses)
    before = sorted(os.listdir(path))

    def fail(*_):
        raise OSError("storage is away")

    monkeypatch.setattr("yieldwatch.sinks.visitors_table.read_if_stored", fail)
    with pytest.raises(OSError):
        upsert_site_visitors(spark, path, responses.limit(3))
    assert sorted(os.listdir(path)) == before


def test_visitor_bands_list_every_day_without_registered_sites(spark):
    end = START + dt.timedelta(days=1)
    report = visitors.visitors_report_by_day(registry_pages(spark, ["[]"]), responses(spark, []), START, end)
    rows = visitors.visitor_bands_by_day(report, START, end).collect()
    assert len(rows) == 10 and {r.n for r in rows} == {0} and {r.date for r in rows} == {START, end}
