"""Forecast daily items sold per category.

Most categories have too few sales to model individually, so the forecast is top-down: trend and weekly
seasonality are fitted on total sales, which are then allocated by each category's recent share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.scratch import materialize

CATEGORY = "product_category_name"
DAYS_PER_WEEK = 7

# Exponential decay half-lives over the full history: one for the trend, one for shares and weekly seasonality.
TREND_HALF_LIFE_WEEKS = 8
HALF_LIFE_DAYS = 90

# Ridge penalty that keeps the slope near zero when there are only a few weeks of history.
_SLOPE_DAMPING = 26


def forecast_category_sales(
    mart_sales_performance: DataFrame, *, first_day: date | None = None, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``first_day`` (default: the day after the last sale), using only earlier data.

    The output also includes actual sales (0 where missing) and a seasonal naive baseline that repeats the last
    week before ``first_day``.
    """
    daily_sales = materialize(
        mart_sales_performance.dropna(subset=[CATEGORY, "sale_date"])
        .groupBy(CATEGORY, "sale_date")
        .agg(F.sum("total_items_sold").alias("items"))
    )
    if first_day is None:
        first_day = (
            daily_sales.agg(F.max("sale_date")).first()[0] or date.today()
        ) + timedelta(days=1)
    daily_sales = daily_sales.select(
        CATEGORY, F.datediff("sale_date", F.lit(first_day)).alias("day"), "items"
    )
    day = F.col("day")
    history = daily_sales.filter(day < 0).withColumn(
        "recent_items", F.col("items") * F.pow(2, day / HALF_LIFE_DAYS)
    )

    weekday_totals = _compute_weekday_totals(history)
    grand_total = sum(weekday_totals) or 1.0
    weekday_factor = F.lit(
        [DAYS_PER_WEEK * total / grand_total for total in weekday_totals]
    )[day % DAYS_PER_WEEK]
    forecast = (
        F.col("share") * weekday_factor * F.greatest(_fit_trend(history), F.lit(0.0))
    )

    horizon = (
        history.groupBy(CATEGORY)
        .agg((F.sum("recent_items") / grand_total).alias("share"))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("same_weekday", day % DAYS_PER_WEEK - DAYS_PER_WEEK)
    )
    return (
        horizon.join(
            daily_sales.toDF(CATEGORY, "day", "actual"), [CATEGORY, "day"], "left"
        )
        .join(
            daily_sales.toDF(CATEGORY, "same_weekday", "baseline"),
            [CATEGORY, "same_weekday"],
            "left",
        )
        .select(
            CATEGORY,
            F.date_add(F.lit(first_day), day).alias("forecast_date"),
            F.zeroifnull("actual").alias("actual_items"),
            F.zeroifnull("baseline").alias("baseline_items"),
            forecast.alias("forecast_items"),
        )
    )


def _compute_weekday_totals(history: DataFrame) -> list[float]:
    """Return recency-weighted sales per day of the week, starting with the weekday of the first forecast day."""
    totals = dict(
        history.groupBy(F.pmod("day", DAYS_PER_WEEK)).sum("recent_items").collect()
    )
    return [totals.get(weekday, 0.0) for weekday in range(DAYS_PER_WEEK)]


def _fit_trend(history: DataFrame) -> Column:
    """Predict total items per ``day`` from a weighted least-squares fit to weekly totals, including empty weeks."""
    totals = dict(
        history.groupBy(F.floor(F.col("day") / DAYS_PER_WEEK)).sum("items").collect()
    )
    if not totals:
        return F.lit(0.0)
    weeks = np.arange(min(totals), 0)
    items = np.array([totals.get(week, 0) for week in weeks])
    weights = 2 ** (weeks / TREND_HALF_LIFE_WEEKS)
    mean_week = np.average(weeks, weights=weights)
    level = np.average(items, weights=weights)
    slope = (
        weights
        @ ((weeks - mean_week) * (items - level))
        / (weights @ (weeks - mean_week) ** 2 + _SLOPE_DAMPING)
    )
    week_offset = (F.col("day") - DAYS_PER_WEEK // 2) / DAYS_PER_WEEK - float(mean_week)
    return (float(level) + float(slope) * week_offset) / DAYS_PER_WEEK
