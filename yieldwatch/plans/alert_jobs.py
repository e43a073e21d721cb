"""Jobs of the low-revenue alert and its diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.operators import (
    alerts,
    breakdowns,
    campaigns,
    diagnosis,
    diagnostics,
    forecast,
    intraday,
    load_check,
    profitability,
    snapshots,
)
from yieldwatch.sources import tables


def _facts(spark: SparkSession, tables_dir: str):
    return tables.cost_snapshots(spark, tables_dir), tables.revenue_snapshots(spark, tables_dir)


def low_revenue_alert(spark: SparkSession, tables_dir: str,
                      day: dt.date = config.DEFAULT_REPORT_DAY, **params) -> DataFrame:
    """Sites with positive latest cost and revenue at most the threshold on ``day``."""
    costs, revenue = _facts(spark, tables_dir)
    return alerts.low_revenue_alert(costs, revenue, day, **params)


def alert_digest(spark: SparkSession, tables_dir: str, day: dt.date = config.DEFAULT_REPORT_DAY,
                 mentions: list[str] | None = None,
                 report_name: str = config.ALERT_REPORT_NAME, **params) -> DataFrame:
    """The message row that summarises the alert of ``day``."""
    alert = low_revenue_alert(spark, tables_dir, day, **params)
    max_revenue = params.get("max_revenue", config.MAX_REVENUE)
    return alerts.alert_digest(alert, day, max_revenue, mentions, report_name)


def alert_backfill(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                   end: dt.date = config.DEFAULT_END, **params) -> DataFrame:
    """The alert of every local day of ``start..end``."""
    costs, revenue = _facts(spark, tables_dir)
    return alerts.alert_backfill(costs, revenue, start, end, **params)


def alert_changes(spark: SparkSession, tables_dir: str,
                  day: dt.date = config.DEFAULT_REPORT_DAY, **params) -> DataFrame:
    """New, ongoing and resolved alert sites of ``day`` against the day before."""
    costs, revenue = _facts(spark, tables_dir)
    return alerts.alert_changes(costs, revenue, day, **params)


def chronic_low_revenue_sites(spark: SparkSession, tables_dir: str,
                              start: dt.date = config.DEFAULT_START, end: dt.date = config.DEFAULT_END,
                              min_days: int = config.CHRONIC_MIN_DAYS, **params) -> DataFrame:
    """Sites in the alert on at least ``min_days`` days of the range."""
    costs, revenue = _facts(spark, tables_dir)
    return alerts.chronic_low_revenue_sites(costs, revenue, start, end, min_days, **params)


def cost_with_revenue(spark: SparkSession, tables_dir: str,
                      day: dt.date = config.DEFAULT_REPORT_DAY, **params) -> DataFrame:
    """Every positive-cost site of ``day`` with revenue and domain, before the threshold."""
    costs, revenue = _facts(spark, tables_dir)
    return alerts.cost_with_revenue(costs, revenue, day, **params)


def latest_snapshot_rows(spark: SparkSession, tables_dir: str,
                         day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Revenue rows of each site's latest snapshot dated ``day``."""
    return snapshots.latest_snapshot_rows(tables.revenue_snapshots(spark, tables_dir), day)


def latest_timestamp(spark: SparkSession, tables_dir: str,
                     day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Instant of each site's last revenue snapshot dated ``day``."""
    return snapshots.latest_timestamp(tables.revenue_snapshots(spark, tables_dir), day)


def snapshot_cost(spark: SparkSession, tables_dir: str,
                  day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Each site's positive latest-snapshot cost on local ``day``."""
    return snapshots.snapshot_cost(tables.cost_snapshots(spark, tables_dir), day)


def snapshot_revenue(spark: SparkSession, tables_dir: str,
                     day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Each site's latest-snapshot revenue and domain dated ``day``."""
    return snapshots.snapshot_revenue(tables.revenue_snapshots(spark, tables_dir), day)


def recent_domain(spark: SparkSession, tables_dir: str, day: dt.date = config.DEFAULT_REPORT_DAY,
                  lookback_days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Newest domain of each site in the lookback window ending on ``day``."""
    return snapshots.recent_domain(tables.revenue_snapshots(spark, tables_dir), day, lookback_days)


def daily_cost(spark: SparkSession, tables_dir: str,
               day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Whole-day cost per site on local ``day``."""
    return diagnostics.daily_cost(tables.cost_snapshots(spark, tables_dir), day)


def daily_low_revenue(spark: SparkSession, tables_dir: str,
                      day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Sites whose whole-day revenue stays at or below the threshold."""
    return diagnostics.daily_low_revenue(tables.revenue_snapshots(spark, tables_dir), day)


def sites_with_revenue(spark: SparkSession, tables_dir: str,
                       day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Distinct sites with a revenue row dated ``day``."""
    return diagnostics.sites_with_revenue(tables.revenue_snapshots(spark, tables_dir), day)


def cost_without_revenue(spark: SparkSession, tables_dir: str,
                         day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """The ten costliest sites of ``day`` without any revenue row."""
    costs, revenue = _facts(spark, tables_dir)
    return diagnostics.cost_without_revenue(costs, revenue, day)


def top_cost_sites(spark: SparkSession, tables_dir: str,
                   day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """The ten sites with the highest whole-day cost."""
    return diagnostics.top_cost_sites(tables.cost_snapshots(spark, tables_dir), day)


def lowest_revenue_sites(spark: SparkSession, tables_dir: str,
                         day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """The ten sites with the lowest whole-day revenue under the threshold."""
    return diagnostics.lowest_revenue_sites(tables.revenue_snapshots(spark, tables_dir), day)


def day_sample_rows(spark: SparkSession, tables_dir: str,
                    day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """A few raw revenue rows dated ``day``."""
    return diagnostics.day_sample_rows(tables.revenue_snapshots(spark, tables_dir), day)


def cost_total_gap(spark: SparkSession, tables_dir: str,
                   day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Latest-snapshot cost against the sum of every cost row, per site."""
    return diagnostics.cost_total_gap(tables.cost_snapshots(spark, tables_dir), day)


def late_revenue_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-days with revenue snapshots taken after their stored date ended."""
    return diagnostics.late_revenue_snapshots(tables.revenue_snapshots(spark, tables_dir))


def site_daily_profitability(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                             end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Daily latest-snapshot cost, revenue and margin per site."""
    costs, revenue = _facts(spark, tables_dir)
    return profitability.site_daily_profitability(costs, revenue, start, end)


def site_daily_scorecard(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                         end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Cost, revenue, requests and visitors per site and day."""
    costs, revenue = _facts(spark, tables_dir)
    return profitability.site_daily_scorecard(costs, revenue, tables.request_counts(spark, tables_dir),
                                              tables.visitor_responses(spark, tables_dir), start, end)


def revenue_per_thousand_visitors(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                                  end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Latest-snapshot revenue per thousand visitors of the site's request domains, per site and day."""
    return profitability.revenue_per_thousand_visitors(site_daily_scorecard(spark, tables_dir, start, end))


def weekly_portfolio_summary(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                             end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Portfolio cost, revenue, margin, requests and visitors per calendar week."""
    return profitability.weekly_portfolio_summary(site_daily_scorecard(spark, tables_dir, start, end))


def revenue_anomaly_detection(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                              end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Site-days whose revenue or cost departs from the site's recent pattern."""
    costs, revenue = _facts(spark, tables_dir)
    return profitability.revenue_anomalies(costs, revenue, start, end)


def campaign_daily_cost(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                        end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Each campaign's cost in its site's latest snapshot, per local day."""
    return breakdowns.campaign_daily_cost(tables.cost_snapshots(spark, tables_dir), start, end)


def ad_unit_revenue_share(spark: SparkSession, tables_dir: str,
                          day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """Each ad unit's revenue and share in its site's latest snapshot of ``day``."""
    return breakdowns.ad_unit_revenue_share(tables.revenue_snapshots(spark, tables_dir), day)


def site_domain_changes(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                        end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Days on which a site's reported domain changed."""
    return breakdowns.site_domain_changes(tables.revenue_snapshots(spark, tables_dir), start, end)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-days whose revenue was restated by a snapshot taken the next day."""
    return breakdowns.revenue_restatements(tables.revenue_snapshots(spark, tables_dir))


def alert_campaigns(spark: SparkSession, tables_dir: str, day: dt.date = config.DEFAULT_REPORT_DAY) -> DataFrame:
    """The campaigns behind each low-revenue alert site of ``day``."""
    costs, revenue = _facts(spark, tables_dir)
    return breakdowns.alert_campaigns(costs, revenue, day)


def site_margin_trend(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                      end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Rolling 7-day margin per site and day, against the 7 days before."""
    costs, revenue = _facts(spark, tables_dir)
    return profitability.site_margin_trend(costs, revenue, start, end)


def campaign_return(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                    end: dt.date = config.DEFAULT_END) -> DataFrame:
    """Each campaign's cost against its part of the site's revenue, best returns of a day first."""
    costs, revenue = _facts(spark, tables_dir)
    return campaigns.campaign_return(costs, revenue, tables.campaign_stats(spark, tables_dir), start, end)


def alert_diagnosis(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                    end: dt.date = config.DEFAULT_END) -> DataFrame:
    """The step between paid click and revenue at which each alert site loses its money."""
    costs, revenue = _facts(spark, tables_dir)
    return diagnosis.alert_diagnosis(costs, revenue, tables.campaign_stats(spark, tables_dir),
                                     tables.visitor_responses(spark, tables_dir),
                                     tables.request_counts(spark, tables_dir), start, end)


def site_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a live site had no revenue rows or no ad requests, with their cost."""
    costs, revenue = _facts(spark, tables_dir)
    return diagnosis.site_outages(costs, revenue, tables.request_counts(spark, tables_dir))


def intraday_spend_guard(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                         end: dt.date = config.DEFAULT_END, max_revenue: float = config.MAX_REVENUE) -> DataFrame:
    """Cost snapshots at which a site had spent while its revenue known by then stayed low."""
    costs, revenue = _facts(spark, tables_dir)
    return intraday.intraday_spend_guard(costs, revenue, start, end, max_revenue)


def alert_forecast(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """How likely each site is to be in the alert, for every day with costs and the day after the last."""
    costs, revenue = _facts(spark, tables_dir)
    if start and end:
        return forecast.alert_forecast(costs, revenue, start, end)
    days = forecast.forecast_days(costs)
    first, last = days.agg(F.min("report_date"), F.max("report_date")).first()
    if first is None:
        return forecast.alert_forecast(costs, revenue, config.DEFAULT_START, config.DEFAULT_END)
    rows = forecast.alert_forecast(costs, revenue, start or first, end or last)
    return rows.join(days, "report_date", "left_semi")


def fact_load_check(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Whether each fact table is loaded completely, and only once, day by day."""
    costs, revenue = _facts(spark, tables_dir)
    return load_check.fact_load_check(costs, revenue, tables.request_counts(spark, tables_dir),
                                      tables.campaign_stats(spark, tables_dir), start, end)


def revenue_change_drivers(spark: SparkSession, tables_dir: str, start: dt.date = config.DEFAULT_START,
                           end: dt.date = config.DEFAULT_END) -> DataFrame:
    """What moved each site's weekly revenue: visitors, ad requests per visitor, or revenue per request."""
    return profitability.revenue_change_drivers(site_daily_scorecard(spark, tables_dir, start, end))
