"""Models trained on the stored tables. Ground truth, where available, is returned with out-of-sample predictions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import categories, forecast, lost_orders, segments
from tallyhouse.sources.tables import read_table, read_tables

TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        *read_tables(spark, data_dir, "stored_customers", "stored_orders")
    )


def predict_lost_orders(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders before `cutoff` and predict cancellation or refund risk for orders at or after it."""
    tables = read_tables(
        spark, data_dir, "stored_customers", "stored_orders", "stored_order_items"
    )
    return lost_orders.predict_lost_orders(*tables, cutoff)


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last four weeks, returning forecast and actual daily order counts per currency."""
    return forecast.backtest_daily_orders(read_table(spark, data_dir, "stored_orders"))


def forecast_coming_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order counts per currency for the four weeks after the latest order."""
    return forecast.forecast_daily_orders(read_table(spark, data_dir, "stored_orders"))


def impute_sku_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every SKU using a model trained on other SKUs."""
    return categories.impute_sku_categories(
        read_table(spark, data_dir, "stored_order_items")
    )
