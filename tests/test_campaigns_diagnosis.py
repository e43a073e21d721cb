"""Campaign returns, the alert's diagnosis, outages and the intraday guard on small invented days."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import collect, costs, d, requests, responses, revenue, ts
from yieldwatch import schemas
from yieldwatch.operators import campaigns, diagnosis, intraday

DAY = d("2024-01-15")


def campaign_costs(spark, rows):
    """Cost rows ``(site_id, campaign_id, cost)`` of one snapshot of the day."""
    return spark.createDataFrame([(s, c, ts("2024-01-15 15:00:00"), cost) for s, c, cost in rows], schemas.COST_SNAPSHOTS)


def stats(spark, rows):
    """Campaign rows ``(site_id, campaign_id, campaign_name, clicks)`` of the day."""
    return spark.createDataFrame([(s, c, DAY, "MOBILE", name, "ENABLED", n) for s, c, name, n in rows],
                                 schemas.CAMPAIGN_STATS)


def test_revenue_is_split_by_clicks_and_by_cost_without_any(spark):
    spent = campaign_costs(spark, [(1, 10, 2.0), (1, 11, 6.0), (2, 20, 1.0), (2, 21, 3.0), (3, 30, 5.0), (0, 1, 9.0)])
    earned = revenue(spark, [(1, "a", "2024-01-15 20:00:00", "2024-01-15", 8e6),
                             (2, "b", "2024-01-15 20:00:00", "2024-01-15", 4e6)])
    clicks = stats(spark, [(1, 10, "old", 2), (1, 10, "young", 1), (1, 11, None, 1), (2, 20, "x", None), (2, 21, "y", -5)])
    rows = campaigns.campaign_return(spent, earned, clicks, DAY, DAY)
    assert [tuple(r)[1:] for r in rows.collect()] == [
        (1, 10, "young", 2.0, 3, 6.0, 3.0),
        (2, 20, "x", 1.0, 0, 1.0, 1.0),
        (2, 21, "y", 3.0, 0, 3.0, 1.0),
        (1, 11, None, 6.0, 1, 2.0, 2.0 / 6.0),
        (3, 30, None, 5.0, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("site, expected", [
    (1, ("yield", d("2024-01-15"))), (2, ("revenue", d("2024-01-12"))), (3, ("requests", None)),
    (4, ("visitors", None)), (5, ("unknown", None))])
def test_money_is_lost_at_the_first_silent_step(spark, site, expected):
    spent = costs(spark, [(s, "2024-01-15 15:00:00", 5.0) for s in range(1, 6)])
    # The stored revenue of sites 3 and 4 is null, so that the alert still knows their domains.
    earned = revenue(spark, [
        (1, "a", "2024-01-15 20:00:00", "2024-01-15", 5e5), (2, "b", "2024-01-12 20:00:00", "2024-01-12", 9e6),
        (2, "b", "2024-01-16 20:00:00", "2024-01-16", 9e6)])
    asked = requests(spark, [(1, "a", "2024-01-15", 9), (2, "b", "2024-01-15", 7), (2, "b", "2024-01-15", -3)])
    seen = responses(spark, [
        (1, "unknown", "day", "2024-01-15", "2024-01-15", "2024-01-16 05:00:00", 200,
         '{"results":[{"date":"2024-01-15","visitors":%d}]}' % (3 if site == 3 else 0))] if site in (3, 4) else [])
    clicks = stats(spark, [(4, 4, "c", 5)])
    rows = diagnosis.alert_diagnosis(spent, earned, clicks, seen, asked, DAY, DAY).where(f"site_id = {site}").collect()
    assert [(r.lost_at, r.last_revenue_date) for r in rows] == [expected]


def outages_in_a_loop(days_seen, good, cost, first, last, latest):
    """Runs of days in ``first..last`` outside ``good``."""
    runs, day = [], first
    while day <= last:
        if day in good:
            day += dt.timedelta(days=1)
            continue
        start = day
        while day <= last and day not in good:
            day += dt.timedelta(days=1)
        end = day - dt.timedelta(days=1)
        total = sum(v for k, v in cost.items() if start <= k <= end)
        runs.append((start, end, (end - start).days + 1, total, end == latest))
    return runs


def test_outages_equal_a_loop_over_days(spark):
    spent = {d("2024-01-02"): 1.0, d("2024-01-03"): 2.0, d("2024-01-06"): 4.0, d("2024-01-09"): 8.0}
    earned, asked = {d("2024-01-01"), d("2024-01-05"), d("2024-01-07")}, {d("2024-01-03"), d("2024-01-04")}
    rows = diagnosis.site_outages(
        costs(spark, [(5, f"{day} 15:00:00", v) for day, v in spent.items()]),
        revenue(spark, [(5, "a", f"{day} 15:00:00", str(day), 1.0) for day in earned] +
                [(0, "a", "2024-01-20 15:00:00", "2024-01-09", 1.0)]),
        requests(spark, [(5, "a", str(day), 3) for day in asked] + [(5, "a", "2024-01-05", 0)]))
    first, last = d("2024-01-01"), d("2024-01-09")
    expected = [(5, kind, *run) for kind, good in (("requests", asked), ("revenue", earned))
                for run in outages_in_a_loop(None, good, spent, first, last, last)]
    assert collect(rows, ["missing", "start_date"]) == expected


def test_guard_knows_only_earlier_revenue(spark):
    spent = costs(spark, [(1, "2024-01-15 12:00:00", 1.0), (1, "2024-01-15 14:00:00.7", 2.0), (1, "2024-01-15 18:00:00", 3.0)])
    earned = [(1, "a", "2024-01-15 11:00:00", "2024-01-15", 5e5), (1, "a", "2024-01-15 14:00:00", "2024-01-15", 7e5),
              (1, "a", "2024-01-15 17:00:00", "2024-01-15", 5e6)]
    full = intraday.intraday_spend_guard(spent, revenue(spark, earned), DAY, DAY).drop("snapshot_at", "revenue_at")
    assert collect(full, ["cost"]) == [(DAY, 1, 1.0, 0.5), (DAY, 1, 2.0, 0.7)]
    by_noon = intraday.intraday_spend_guard(spent.limit(1), revenue(spark, earned[:1]), DAY, DAY)
    assert collect(by_noon.drop("snapshot_at", "revenue_at")) == [(DAY, 1, 1.0, 0.5)]
