"""The alert's snapshot, day and rounding rules on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import collect, costs, revenue
from yieldwatch.operators import alerts, diagnostics, snapshots

DAY = dt.date(2024, 1, 15)

COSTS = [
    (0, "2024-01-15 20:00:00", 3.0),      # the excluded site
    (1, "2024-01-15 12:00:00", 4.0),      # an older snapshot
    (1, "2024-01-16 02:00:00", 6.0),      # 23:00 local, tied rows
    (1, "2024-01-16 02:00:00", 4.0),
    (1, "2024-01-16 03:00:00", 99.0),     # already the next local day
    (2, "2024-01-15 20:00:00", 5.0),      # revenue exactly at the threshold
    (3, "2024-01-15 20:00:00", 5.0),      # revenue just above it
    (4, "2024-01-15 20:00:00", 7.0),      # revenue only the day before
    (5, "2024-01-15 20:00:00", 1.015),    # never any revenue; rounds to 1.01
    (6, "2024-01-15 12:00:00", 8.0),      # older snapshot
    (6, "2024-01-15 20:00:00", 0.0),      # latest cost is zero
    (7, "2024-01-15 02:59:59", 9.0),      # previous local day
]

REVENUE = [
    (1, "old.example", "2024-01-15 12:00:00", "2024-01-15", 9_000_000.0),
    (1, "a.example", "2024-01-15 22:00:00", "2024-01-15", 200_000.0),
    (1, "m.a.example", "2024-01-15 22:00:00.250000", "2024-01-15", 300_000.0),
    (2, "b.example", "2024-01-16 06:00:00", "2024-01-15", 1_000_000.0),
    (3, "c.example", "2024-01-15 22:00:00", "2024-01-15", 1_000_001.0),
    (4, "d.example", "2024-01-14 22:00:00", "2024-01-14", 5_000_000.0),
]


@pytest.fixture(scope="module")
def facts(spark):
    return costs(spark, COSTS), revenue(spark, REVENUE)


def test_alert_rows_and_order(facts):
    c, r = facts
    rows = [tuple(x) for x in alerts.low_revenue_alert(c, r, DAY).collect()]
    assert rows == [
        (4, "unknown", 7.0, 0.0),
        (5, "unknown", 1.01, 0.0),
        (1, "m.a.example", 10.0, 0.5),
        (2, "b.example", 5.0, 1.0),
    ]


def test_lookback_two_days_finds_the_older_domain(facts):
    c, r = facts
    rows = {x.site_id: x.domain for x in alerts.low_revenue_alert(c, r, DAY, lookback_days=2).collect()}
    assert rows[4] == "d.example"
    assert rows[5] == "unknown"


def test_site_zero_kept_when_asked(facts):
    c, r = facts
    sites = {x.site_id for x in alerts.low_revenue_alert(c, r, DAY, exclude_site_zero=False).collect()}
    assert 0 in sites


def test_snapshot_cost_takes_only_the_latest_instant(facts):
    c, _ = facts
    assert dict(collect(snapshots.snapshot_cost(c, DAY))) == {0: 3.0, 1: 10.0, 2: 5.0, 3: 5.0, 4: 7.0, 5: 1.015}


def test_whole_day_diagnostics_differ_on_purpose(facts):
    c, r = facts
    assert dict(collect(diagnostics.daily_cost(c, DAY)))[1] == 14.0
    missing = collect(diagnostics.cost_without_revenue(c, r, DAY), ["rank"])
    assert [row[1] for row in missing] == [6, 4, 0, 5]


def test_sub_second_rows_share_one_snapshot(facts):
    _, r = facts
    latest = dict(collect(snapshots.latest_timestamp(r, DAY)))
    assert latest[1].replace(tzinfo=None) == latest[1].replace(tzinfo=None, microsecond=0)
    rows = snapshots.latest_snapshot_rows(r, DAY).where("site_id = 1").collect()
    assert sorted(x.domain for x in rows) == ["a.example", "m.a.example"]


def test_revenue_snapshot_domain_is_the_greatest(facts):
    _, r = facts
    rows = {x.site_id: (x.domain, x.revenue) for x in snapshots.snapshot_revenue(r, DAY).collect()}
    assert rows[1] == ("m.a.example", 0.5)
    assert rows[2] == ("b.example", 1.0)


def test_an_older_snapshot_never_changes_the_figures(spark, facts):
    c, r = facts
    before = collect(alerts.low_revenue_alert(c, r, DAY), ["site_id"])
    older = costs(spark, [(1, "2024-01-15 06:00:00", 500.0), (2, "2024-01-15 09:00:00", 0.0)])
    rev_older = revenue(spark, [(1, "z.example", "2024-01-15 03:00:00", "2024-01-15", 7e9)])
    after = collect(alerts.low_revenue_alert(c.unionByName(older), r.unionByName(rev_older), DAY), ["site_id"])
    assert before == after


def test_results_do_not_depend_on_partitioning(facts):
    c, r = facts
    base = collect(alerts.low_revenue_alert(c, r, DAY), ["site_id"])
    spread = collect(alerts.low_revenue_alert(c.repartition(7), r.repartition(5), DAY), ["site_id"])
    assert base == spread


def test_backfill_day_equals_the_daily_alert(facts):
    c, r = facts
    day = collect(alerts.low_revenue_alert(c, r, DAY), ["site_id"])
    filled = alerts.alert_backfill(c, r, dt.date(2024, 1, 14), dt.date(2024, 1, 16))
    same_day = collect(filled.where(filled.report_date == DAY).drop("report_date"), ["site_id"])
    assert day == same_day


def test_changes_between_days(spark):
    c = costs(spark, [
        (1, "2024-01-14 20:00:00", 2.0), (1, "2024-01-15 20:00:00", 2.0),   # listed both days
        (2, "2024-01-15 20:00:00", 3.0),                                     # new
        (3, "2024-01-14 20:00:00", 4.0),                                     # resolved
    ])
    r = revenue(spark, [(9, "x.example", "2024-01-15 20:00:00", "2024-01-15", 1.0)])
    rows = {x.site_id: (x.status, x.cost) for x in alerts.alert_changes(c, r, DAY).collect()}
    assert rows == {1: ("ongoing", 2.0), 2: ("new", 3.0), 3: ("resolved", None)}


def test_chronic_sites_need_enough_days(spark):
    c = costs(spark, [(1, f"2024-01-{day:02d} 20:00:00", 1.5) for day in (10, 11, 12)]
              + [(2, "2024-01-10 20:00:00", 9.0)])
    r = revenue(spark, [(9, "x.example", "2024-01-10 20:00:00", "2024-01-10", 1.0)])
    rows = collect(alerts.chronic_low_revenue_sites(c, r, dt.date(2024, 1, 1), dt.date(2024, 1, 31), min_days=3))
    assert rows == [(1, 3, dt.date(2024, 1, 10), dt.date(2024, 1, 12), 4.5, 0.0)]


def test_digest_sample_and_payload(spark, facts):
    import json
    c, r = facts
    alert = alerts.low_revenue_alert(c, r, DAY)
    digest = alerts.alert_digest(alert, DAY, 1.0, ["123", "456"], "report.csv", sample_size=3).collect()
    assert len(digest) == 1
    row = digest[0]
    assert row.n_sites == 4 and [s.site_id for s in row.sample] == [4, 5, 1]
    payload = json.loads(row.payload)
    assert set(payload) == {"report_date", "n_sites", "max_revenue", "sample", "mentions", "report_name"}
    assert payload["report_date"] == "2024-01-15" and payload["mentions"] == ["123", "456"]


def test_digest_is_empty_without_alert_sites(spark, facts):
    c, r = facts
    empty = alerts.low_revenue_alert(c, r, dt.date(2023, 6, 1))
    assert alerts.alert_digest(empty, dt.date(2023, 6, 1)).count() == 0


def test_weekly_summary_weeks_start_on_monday(spark):
    from yieldwatch.operators.profitability import weekly_portfolio_summary
    card = spark.createDataFrame([
        (1, dt.date(2024, 1, 14), 2.0, 5.0, 1000, None),   # a Sunday: the week of Monday the 8th
        (1, dt.date(2024, 1, 15), 1.0, 3.0, 0, None),      # a Monday starts a new week
        (2, dt.date(2024, 1, 21), 0.0, 1.0, 0, 7),         # the Sunday of the same week
        (2, dt.date(2024, 1, 22), 4.0, 0.0, 2000, 3),
    ], "site_id bigint, date date, cost double, revenue double, total_requests bigint, visitors bigint")
    got = collect(weekly_portfolio_summary(card), ["week_start"])
    assert got == [
        (dt.date(2024, 1, 8), 1, 1, 2.0, 5.0, 3.0, 1000, None, 5.0),
        (dt.date(2024, 1, 15), 2, 2, 1.0, 4.0, 3.0, 0, 7, None),
        (dt.date(2024, 1, 22), 1, 1, 4.0, 0.0, -4.0, 2000, 3, 0.0),
    ]


def test_revenue_per_thousand_visitors_needs_visitors(spark):
    from yieldwatch.operators.profitability import revenue_per_thousand_visitors
    card = spark.createDataFrame([
        (1, dt.date(2024, 1, 15), 1.0, 2.5, 10, 500),
        (2, dt.date(2024, 1, 15), 0.0, 3.0, 10, 0),       # visitors counted as 0: no ratio
        (3, dt.date(2024, 1, 15), 0.0, 9.0, 10, None),    # no visitors known: left out
    ], "site_id bigint, date date, cost double, revenue double, total_requests bigint, visitors bigint")
    assert collect(revenue_per_thousand_visitors(card), ["site_id"]) == [
        (1, dt.date(2024, 1, 15), 2.5, 500, 5.0),
        (2, dt.date(2024, 1, 15), 3.0, 0, None),
    ]
