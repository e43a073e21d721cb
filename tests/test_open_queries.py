"""Queries whose rows are open or approximate, checked by properties and brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd

from tests.rows import costs, revenue
from yieldwatch.operators import diagnostics, profitability
from yieldwatch.plans import warehouse_jobs
from yieldwatch.sources import tables

START, END = dt.date(2024, 1, 1), dt.date(2024, 2, 29)


def test_day_sample_is_a_sub_multiset_of_the_day(spark, odd_dir):
    rev = tables.revenue_snapshots(spark, odd_dir)
    day = dt.date(2024, 1, 15)
    rows = [tuple(r) for r in rev.where(rev.date == day).collect()]
    for n in (0, 3, len(rows) + 5):
        sample = [tuple(r) for r in diagnostics.day_sample_rows(rev, day, n).collect()]
        assert len(sample) == min(n, len(rows))
        have, take = Counter(rows), Counter(sample)
        assert all(take[k] <= have[k] for k in take)


def test_previews_have_at_most_n_lines_per_table(spark, small_dir):
    lines = warehouse_jobs.table_preview(spark, small_dir).collect()
    per_table = Counter(r.table_name for r in lines)
    assert per_table["registry_pages"] == 1
    assert all(count == 5 for name, count in per_table.items() if name != "registry_pages")
    assert all(" | " in r.line for r in lines if r.table_name != "registry_pages")


def brute_force_anomalies(daily: pd.DataFrame, baseline_days=14, min_history=7, z=3.0, drop=0.5):
    flagged = set()
    for site, group in daily.sort_values("date").groupby("site_id"):
        values = group.to_dict("records")
        for i, row in enumerate(values):
            past = values[max(0, i - baseline_days):i]
            if len(past) < min_history:
                continue
            rev = [p["revenue"] for p in past]
            cost = [p["cost"] for p in past]
            mean_r, mean_c = sum(rev) / len(rev), sum(cost) / len(cost)
            sd_r = math.sqrt(sum((x - mean_r) ** 2 for x in rev) / (len(rev) - 1))
            sd_c = math.sqrt(sum((x - mean_c) ** 2 for x in cost) / (len(cost) - 1))
            dropped = mean_r > 0 and row["revenue"] < mean_r * drop
            out_r = sd_r > 0 and abs(row["revenue"] - mean_r) / sd_r > z
            out_c = sd_c > 0 and abs(row["cost"] - mean_c) / sd_c > z
            if dropped or out_r or out_c:
                flagged.add((site, row["date"]))
    return flagged


def test_anomalies_match_a_brute_force_baseline(spark, small_dir):
    c, r = tables.cost_snapshots(spark, small_dir), tables.revenue_snapshots(spark, small_dir)
    daily = profitability.site_daily_profitability(c, r, START, END).toPandas()
    got = {(x.site_id, x.date) for x in profitability.revenue_anomalies(c, r, START, END).collect()}
    assert got == brute_force_anomalies(daily)


def test_a_revenue_collapse_is_flagged(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(20)]
    rev_rows = [(5, "s.example", f"{d} 20:00:00", str(d), 3_000_000.0 + 10_000.0 * (i % 3))
                for i, d in enumerate(days)]
    rev_rows[-1] = (5, "s.example", f"{days[-1]} 20:00:00", str(days[-1]), 100_000.0)
    cost_rows = [(5, f"{d} 20:00:00", 1.0) for d in days]
    flagged = profitability.revenue_anomalies(costs(spark, cost_rows), revenue(spark, rev_rows), days[0], days[-1])
    rows = {(x.date, x.reasons) for x in flagged.collect()}
    assert (days[-1], "revenue_drop,revenue_outlier") in rows
    assert all(d == days[-1] for d, _ in rows)
