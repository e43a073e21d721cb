"""How likely each site is to be in tomorrow's low-revenue alert.

A site's past week puts it into one of a few states: how often it was listed
among its spending days, whether it spent yesterday and whether it was listed
then.  How often sites of that state were listed the next day, over the whole
portfolio, is the first half of the forecast; the site's own record over four
weeks is the other, and weighs more the longer it is.

Everything known about a day comes from earlier days, so a forecast never
changes afterwards, and a day alone gives the same rows as within a range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch import config
from yieldwatch.functions.columns import local_date
from yieldwatch.operators.alerts import cost_with_revenue_by_day

# Days in which a site must have spent to get a forecast, and which make its state.
ACTIVE_DAYS = 7
# Days of a site's own record.
RECORD_DAYS = 28
# Days from which the portfolio's rates are learned.
LEARNING_DAYS = 90
# Observations that a prior counts as: of a state's rate, and of a site's record.
STATE_PRIOR = 4.0
RECORD_PRIOR = 7.0


def _before(partition: str, days: int):
    """Rows of the ``days`` calendar days before a row's own."""
    return Window.partitionBy(partition).orderBy(F.unix_date("date")).rangeBetween(-days, -1)


def _site_histories(figures: DataFrame) -> DataFrame:
    """One row per site and day with spending in the week before: outcome, state and record.

    ``figures`` has one row per site and day with cost, and whether it was ``listed``.
    """
    # A spending day also makes the days after it appear, which may have no rows of their own.
    after = F.explode(F.sequence(F.lit(0), F.lit(ACTIVE_DAYS))).alias("after")
    days = figures.select("site_id", "date", "listed", after).select(
        "site_id", F.date_add("date", F.col("after")).alias("date"),
        (F.col("after") == 0).cast("int").alias("spent"),
        F.when(F.col("after") == 0, F.col("listed")).otherwise(0).alias("listed"),
    ).groupBy("site_id", "date").agg(F.max("spent").alias("spent"), F.max("listed").alias("listed"))
    week, record, yesterday = (_before("site_id", n) for n in (ACTIVE_DAYS, RECORD_DAYS, 1))

    def total(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    first = F.min(F.when(F.col("spent") == 1, F.col("date"))).over(record)
    history = days.select(
        "site_id", "date", "spent", "listed",
        total("spent", week).alias("week_spent"), total("listed", week).alias("week_listed"),
        total("spent", yesterday).alias("spent_before"), total("listed", yesterday).alias("listed_before"),
        total("listed", record).alias("record_listed"), F.datediff("date", first).alias("record_days"),
    ).where("week_spent > 0")
    share = F.round(4 * F.col("week_listed") / F.col("week_spent"))
    return history.withColumn(
        "state", (share * 4 + F.col("listed_before") * 2 + F.col("spent_before")).cast("int"))


def _state_rates(histories: DataFrame) -> DataFrame:
    """Per state and day: how many sites of the state there were on the days before, and how many were listed."""
    per_day = histories.groupBy("state", "date").agg(
        F.count("*").alias("sites"), F.sum("listed").alias("listed"), F.sum("spent").alias("spent"))
    # A day on which no site spent says nothing about the alert: its costs aren't loaded.
    known = F.sum("spent").over(Window.partitionBy("date")) > 0
    per_day = per_day.select("state", "date", F.when(known, F.col("sites")).otherwise(0).alias("sites"), "listed")
    past = _before("state", LEARNING_DAYS)
    return per_day.select(
        "state", "date", F.coalesce(F.sum("sites").over(past), F.lit(0)).alias("seen"),
        F.coalesce(F.sum("listed").over(past), F.lit(0)).alias("seen_listed"))


def alert_forecast(costs: DataFrame, revenue: DataFrame, start: dt.date, end: dt.date,
                   max_revenue: float = config.MAX_REVENUE, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """For each day of the range and site that spent in the week before: the probability of an alert.

    Only cost and revenue of earlier days are read.  Site 0 never is in the alert.
    """
    first = start - dt.timedelta(days=LEARNING_DAYS + RECORD_DAYS)
    figures = cost_with_revenue_by_day(costs, revenue, first, end - dt.timedelta(days=1), tz=tz)
    listed = (F.col("revenue") <= F.lit(max_revenue)).cast("int").alias("listed")
    histories = _site_histories(figures.where("site_id != 0").select("site_id", "date", listed))
    wanted = histories.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    rows = wanted.join(_state_rates(histories), ["state", "date"])
    own = (F.col("week_listed") + 0.3) / (F.col("week_spent") + 2)
    by_state = (F.col("seen_listed") + STATE_PRIOR * own) / (F.col("seen") + STATE_PRIOR)
    probability = (F.col("record_listed") + RECORD_PRIOR * by_state) / (F.col("record_days") + RECORD_PRIOR)
    return rows.select(F.col("date").alias("report_date"), "site_id", probability.alias("probability"))


def forecast_days(costs: DataFrame, tz: str = config.BUSINESS_TZ) -> DataFrame:
    """The local days with cost rows and the day after the last, one row each."""
    days = costs.select(local_date("timestamp", tz).alias("report_date")).distinct()
    return days.union(days.agg(F.date_add(F.max("report_date"), 1)))


def forecast_errors(forecast: DataFrame, alert: DataFrame, days: DataFrame) -> DataFrame:
    """One row: mean squared error of the forecast, and of repeating the day before.

    ``alert`` holds the alert rows of all ``days`` and of the day before the first.
    """
    listed = alert.select("report_date", "site_id", F.lit(1.0).alias("outcome"))
    repeated = alert.select(F.date_add("report_date", 1).alias("report_date"), "site_id", F.lit(1.0).alias("repeated"))
    keys = ["report_date", "site_id"]
    rows = forecast.join(days, "report_date", "left_semi").join(listed, keys, "left").join(repeated, keys, "left")
    rows = rows.fillna(0.0, ["outcome", "repeated"])

    def error(column: str) -> Column:
        return F.avg((F.col(column) - F.col("outcome")) * (F.col(column) - F.col("outcome")))

    return rows.agg(F.count("*").alias("n_rows"), error("probability").alias("forecast_error"),
                    error("repeated").alias("repeated_error"))
