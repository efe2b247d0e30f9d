"""Forecast daily order counts per currency as a linear trend times day-of-week and day-of-month seasonal factors.

Orders are first aggregated by day. The model is then fitted with window functions over one row per currency and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from tallyhouse.functions.times import utc_date

# The final level adjustment compares actual and fitted orders over this many trailing days.
LEVEL_DAYS = 56

# Shorter histories use a flat trend, since the slope would mostly reflect weekly seasonality.
MIN_TREND_DAYS = 28

# Pseudocount added to both actual and expected orders, which shrinks each factor toward 1 when data is sparse.
PRIOR_ORDERS = 50


def backtest_daily_orders(orders: DataFrame, horizon: int = 28) -> DataFrame:
    """Hold out the last `horizon` days, forecast them from all earlier days, and return actual and forecast counts."""
    forecast = _forecast(_build_daily_series(orders, days_ahead=0), held_back=horizon)
    return forecast.select(
        "currency",
        "order_date",
        col("orders").alias("actual_orders"),
        "forecast_orders",
    )


def forecast_daily_orders(orders: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the `horizon` days after the last order."""
    forecast = _forecast(_build_daily_series(orders, days_ahead=horizon), held_back=0)
    return forecast.select("currency", "order_date", "forecast_orders")


def _build_daily_series(orders: DataFrame, days_ahead: int) -> DataFrame:
    """Build a zero-filled series of daily order counts for each currency, starting at its first order.

    The series ends `days_ahead` days after the latest order date in any currency. `days_ago` counts back from that
    latest order date.
    """
    counts = orders.groupBy("currency", utc_date("order_ts").alias("order_date")).agg(
        count("*").alias("orders")
    )
    last_day = orders.agg(utc_date(F.max("order_ts"))).scalar()
    intervals = counts.withColumn("last_day", last_day).withColumn(
        "next_date",
        lead("order_date").over(Window.partitionBy("currency").orderBy("order_date")),
    )
    end_date = coalesce(col("next_date") - 1, col("last_day") + days_ahead)
    day = col("order_date") + col("step")
    return intervals.withColumn(
        "step", explode(sequence(lit(0), datediff(end_date, "order_date")))
    ).select(
        "currency",
        day.alias("order_date"),
        when(col("step") == 0, col("orders")).otherwise(0).alias("orders"),
        datediff("last_day", day).alias("days_ago"),
    )


def _forecast(daily_orders: DataFrame, held_back: int) -> DataFrame:
    """Fit on the training period and forecast the remaining days, omitting currencies with no training data."""
    by_currency = Window.partitionBy("currency")
    is_train = col("days_ago") >= held_back
    actual = when(is_train, col("orders"))
    time = -col("days_ago")
    linear_fit = (
        regr_intercept(actual, time).over(by_currency)
        + regr_slope(actual, time).over(by_currency) * time
    )
    trend = when(
        count(actual).over(by_currency) >= MIN_TREND_DAYS,
        greatest(linear_fit, lit(0.0)),
    )
    forecast = daily_orders.withColumn(
        "forecast_orders", trend.otherwise(avg(actual).over(by_currency))
    )

    is_recent = col("days_ago") < held_back + LEVEL_DAYS
    for season in (dayofweek("order_date"), dayofmonth("order_date"), is_recent):
        by_season = Window.partitionBy("currency", season)
        expected = F.sum(when(is_train, col("forecast_orders"))).over(by_season)
        factor = coalesce(
            (F.sum(actual).over(by_season) + PRIOR_ORDERS) / (expected + PRIOR_ORDERS),
            lit(1.0),
        )
        forecast = forecast.withColumn(
            "forecast_orders", col("forecast_orders") * factor
        )
    return forecast.where(~is_train & col("forecast_orders").isNotNull())
