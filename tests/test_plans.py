"""Plan shape: filters reach the scans, no Python runs in the data path, no cartesian products."""

from __future__ import annotations

import re

import pytest

from tests.jobs import job
from yieldwatch.plans import reference_sql_names


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_alert_filters_reach_both_scans(spark, small_dir):
    text = plan(job("low_revenue_alert")(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-15), LessThanOrEqual(date,2024-01-15)" in text
    assert "GreaterThanOrEqual(timestamp," in text and "LessThan(timestamp," in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(job("snapshot_cost")(spark, small_dir))
    assert "ReadSchema: struct<site_id:bigint,timestamp:timestamp,cost:double>" in text
    text = plan(job("requests_by_site")(spark, small_dir))
    assert "ReadSchema: struct<site_id:bigint,domain:string,date:date,requests:bigint>" in text


def test_latest_rows_take_one_plan(spark, small_dir):
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    rows = job("latest_snapshot_rows")(spark, small_dir)
    text = plan(rows)
    assert "LeftSemi" in text and "Window" not in text and "checkpoint" not in text.lower()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= len(jobs_before) + 1  # the schema's footer at most


def test_raw_revenue_rows_are_hashed_not_sorted(spark, small_dir):
    from yieldwatch.operators.snapshots import revenue_snapshot_totals
    from yieldwatch.sources import tables
    lines = plan(revenue_snapshot_totals(tables.revenue_snapshots(spark, small_dir))).split("(2)")[0].splitlines()
    tree = [line for line in lines if "Aggregate" in line or "Sort" in line]
    assert "HashAggregate" in tree[-1]


@pytest.mark.parametrize("name", ["visitors_for_day", "visitors_for_period", "site_visitors_upsert", "failed_visitor_fetches"])
def test_response_bodies_stay_out_of_the_shuffle(spark, small_dir, name):
    from yieldwatch.operators import visitors
    from yieldwatch.sources import tables
    import datetime as dt
    responses = tables.visitor_responses(spark, small_dir)
    day = dt.date(2024, 1, 15)
    rows = {"visitors_for_day": lambda: visitors.visitors_for_day(responses, day),
            "visitors_for_period": lambda: visitors.visitors_for_period(responses, day, day),
            "site_visitors_upsert": lambda: visitors.daily_site_visitors(responses),
            "failed_visitor_fetches": lambda: visitors.failed_visitor_fetches(responses)}[name]()
    for part in plan(rows).split("\n\n"):
        if "Exchange" in part.split("\n")[0]:
            assert "body#" not in part


WITHOUT_SQL = ["alert_digest", "day_sample_rows", "table_preview", "approx_request_quantiles",
               "approx_daily_distinct_counts", "revenue_anomaly_detection"]


@pytest.mark.parametrize("name", reference_sql_names() + WITHOUT_SQL)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    text = plan(job(name)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


# Operators that shrink a partition before its rows leave the task: partial aggregates and limits.
MAP_SIDE_REDUCERS = {"HashAggregate", "ObjectHashAggregate", "SortAggregate", "WindowGroupLimit", "LocalLimit"}


def _children(node) -> list:
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _reaches_raw_rows(node) -> bool:
    """True when a path from ``node`` reaches a file scan without passing a reducer or an exchange."""
    name = node.nodeName()
    if name in MAP_SIDE_REDUCERS or name in ("Exchange", "BroadcastExchange"):
        return False
    if name.startswith("Scan") and "ExistingRDD" not in name:
        return True
    return any(_reaches_raw_rows(child) for child in _children(node))


def raw_row_shuffles(node) -> list[str]:
    """Shuffles whose input holds raw scanned rows, not yet combined on the map side."""
    found = []
    if node.nodeName() == "Exchange" and _reaches_raw_rows(_children(node)[0]):
        found.append(node.toString().splitlines()[0])
    for child in _children(node):
        found.extend(raw_row_shuffles(child))
    return found


@pytest.fixture
def planned_without_aqe(spark):
    """Plan with adaptive execution off, so the physical plan shows every exchange up front."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_raw_shuffle_detector_sees_a_raw_repartition(planned_without_aqe, small_dir):
    from yieldwatch.sources import tables
    rows = tables.request_counts(planned_without_aqe, small_dir)
    assert raw_row_shuffles(rows.repartition("site_id")._jdf.queryExecution().executedPlan())
    assert not raw_row_shuffles(rows.groupBy("site_id").count()._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("name", reference_sql_names() + WITHOUT_SQL)
def test_rows_are_combined_before_any_shuffle(planned_without_aqe, small_dir, name):
    # A key holding a large share of the rows then reaches the shuffle as a few partial rows.
    df = job(name)(planned_without_aqe, small_dir)
    assert raw_row_shuffles(df._jdf.queryExecution().executedPlan()) == []


def test_ingested_table_reads_open_one_side_only(spark, small_dir, tmp_path):
    from yieldwatch import schemas
    from yieldwatch.sources import ingest, tables
    out = str(tmp_path)
    ingest.write_checked(ingest.request_tagged(tables.request_counts(spark, small_dir)), out, "date")
    valid = plan(ingest.read_valid(spark, out, schemas.REQUEST_COUNTS).where("date = '2024-01-15'"))
    assert re.search(r"PartitionFilters: \[[^\]]*NOT quarantined", valid) and re.search(r"PartitionFilters: \[[^\]]*date", valid)
    quarantined = plan(ingest.read_quarantine(spark, out, schemas.REQUEST_COUNTS))
    assert re.search(r"PartitionFilters: \[[^\]]*quarantined", quarantined)
