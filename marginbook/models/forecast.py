"""Month-ahead forecasts of daily income for each branch."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    weekday,
    when,
)

from marginbook.books import Books
from marginbook.reports.income import daily_series
from marginbook.rules import STANDARD, Rules
from marginbook.sources.inputs import Source
from marginbook.storage.scratch import materialize

# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 120

# Cap daily income at this per-branch quantile to limit one-off deals and data entry errors.
CEILING_QUANTILE = 0.99

# Prior weight, in weeks, for shrinking a branch's weekday seasonality towards the global pattern.
PRIOR_WEEKS = 30


def forecast_month(
    ledger: DataFrame, year: int, month: int, ceiling_quantile: float = CEILING_QUANTILE
) -> DataFrame:
    """Forecast a month's daily income from year-to-date history and return it with the actuals.

    The baseline is the branch's exponentially weighted mean times the global weekday factor. It is
    blended with the branch's own weekday mean, which gains weight with more history. Each window
    partition holds at most one year of daily rows for one branch.
    """
    month_start = date(year, month, 1)
    month_end = date(year, month, calendar.monthrange(year, month)[1])
    daily_income = daily_series(ledger, date(year, 1, 1), month_end)
    in_history = col("sale_date") < month_start
    branch_window = Window.partitionBy("location")
    ceiling = percentile(when(in_history, col("income")), ceiling_quantile).over(
        branch_window
    )
    age_days = datediff(lit(month_start), "sale_date")
    daily_income = daily_income.withColumns(
        {
            "weekday": weekday("sale_date"),
            "weight": when(in_history, F.pow(0.5, age_days / HALF_LIFE_DAYS)).otherwise(
                0.0
            ),
            "tamed": greatest(least("income", ceiling), lit(0.0)),
            "has_history": bool_or(in_history & (col("line_count") > 0)).over(
                branch_window
            ),
        }
    )
    daily_income = materialize(daily_income.filter("has_history"), "branch-days")

    weighted_income = F.sum(col("tamed") * col("weight"))
    total_weight = F.sum("weight")
    weighted_mean = try_divide(weighted_income, total_weight)
    weekday_means = daily_income.groupBy("weekday").agg(
        weighted_mean.alias("weekday_level")
    )
    weekday_factor = try_divide(
        "weekday_level", daily_income.agg(weighted_mean).scalar()
    )
    baseline = (
        weighted_income.over(branch_window)
        / total_weight.over(branch_window)
        * coalesce(weekday_factor, lit(1.0))
    )
    weekday_window = Window.partitionBy("location", "weekday")
    forecast = (weighted_income.over(weekday_window) + PRIOR_WEEKS * baseline) / (
        total_weight.over(weekday_window) + PRIOR_WEEKS
    )
    return (
        daily_income.join(broadcast(weekday_means), "weekday")
        .withColumn("forecast_income", forecast)
        .filter(~in_history)
        .selectExpr(
            "location", "sale_date", "income AS actual_income", "forecast_income"
        )
    )


def income_forecast(
    spark: SparkSession,
    source: Source,
    rules: Rules = STANDARD,
    month: int = 12,
    ceiling_quantile: float = CEILING_QUANTILE,
) -> DataFrame:
    """Forecast each branch's daily income for a month (December by default) from prior months."""
    ledger = Books(spark, source, rules).income_ledger
    return forecast_month(ledger, rules.year, month, ceiling_quantile)
