"""The alert forecast: better than repeating yesterday, and blind to everything later."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.rows import collect, d
from yieldwatch import config
from yieldwatch.functions.columns import local_date
from yieldwatch.operators import alerts, forecast
from yieldwatch.plans import alert_jobs
from yieldwatch.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_backtest_beats_repeating_yesterday(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    costs, revenue = tables.cost_snapshots(spark, path), tables.revenue_snapshots(spark, path)
    days = forecast.forecast_days(costs)
    last = days.agg(F.max("report_date")).first()[0]
    alert = alerts.alert_backfill(costs, revenue, config.DEFAULT_START - dt.timedelta(days=1), last)
    errors = forecast.forecast_errors(alert_jobs.alert_forecast(spark, path), alert,
                                      days.where(F.col("report_date") < F.lit(last))).first()
    assert errors.n_rows > 100
    assert errors.forecast_error <= 0.75 * errors.repeated_error


def test_later_rows_change_nothing(spark, small_dir):
    day = d("2024-02-01")
    costs, revenue = tables.cost_snapshots(spark, small_dir), tables.revenue_snapshots(spark, small_dir)
    full = collect(forecast.alert_forecast(costs, revenue, d("2024-01-20"), day).where(
        F.col("report_date") == F.lit(day)), ["site_id"])
    before = local_date("timestamp", config.BUSINESS_TZ) < F.lit(day)
    cut = collect(forecast.alert_forecast(costs.where(before), revenue.where(F.col("date") < F.lit(day)), day, day),
                  ["site_id"])
    assert full == cut and full
    assert all(0 <= p <= 1 for _, _, p in full)
