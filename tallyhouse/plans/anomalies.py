"""Anomaly detection for stored rows that passed validation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, when

from tallyhouse.functions.numbers import line_value, coalesce_money_to_zero
from tallyhouse.functions.times import MICROS_PER_SECOND, micros_between, to_micros
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import (
    SlicedWindow,
    group_sum,
    previous_row,
    running_sum,
)
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.sources.folders import materialize


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose total differs from the sum of their lines, orders without lines, and lines without an order."""
    line_totals = items.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum(line_value()).alias("value")
    )
    total = col("total_amount")
    line_sum = col("value")
    finding = (
        when(total.isNull(), "no_order")
        .when(line_sum.isNull(), "no_lines")
        .when(total != line_sum, "mismatch")
    )
    return (
        orders.select("order_id", "total_amount")
        .join(line_totals, "order_id", "full")
        .select(
            "order_id",
            finding.alias("finding"),
            "total_amount",
            coalesce("lines", lit(0)).alias("line_count"),
            coalesce_money_to_zero(line_sum).alias("line_total"),
            (coalesce_money_to_zero(total) - coalesce_money_to_zero(line_sum))
            .cast(MONEY_TOTAL)
            .alias("difference"),
        )
        .where("finding IS NOT NULL")
    )


def double_submitted_orders(
    orders: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find orders placed within `max_gap` of the previous order with the same customer, total and currency."""
    keys = ["customer_id", "total_amount", "currency"]
    window = SlicedWindow.over(
        orders.select(*keys, "order_ts", "order_id"), keys, ["order_ts", "order_id"]
    )
    gap = micros_between("previous.order_ts", "order_ts")
    return (
        window.compute(previous=previous_row("order_id", "order_ts"))
        .rows.where(gap <= to_micros(max_gap))
        .select(
            "order_id",
            col("previous.order_id").alias("previous_order_id"),
            "customer_id",
            "total_amount",
            floor(gap / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def median_prices(items: DataFrame) -> DataFrame:
    """Compute each SKU's exact lower median price from a price histogram rather than from individual lines."""
    histogram = items.groupBy("sku", "unit_price").agg(count("*").alias("lines"))
    window = SlicedWindow.over(histogram, ["sku"], ["unit_price"])
    return (
        window.compute(up_to=running_sum("lines"), all_lines=group_sum("lines"))
        .rows.where("(all_lines + 1) div 2 BETWEEN up_to - lines + 1 AND up_to")
        .select("sku", col("unit_price").alias("median_price"))
    )


def price_outliers(items: DataFrame, factor: int = 5) -> DataFrame:
    """Find lines whose positive price is at least `factor` times above or below the median price of their SKU."""
    priced_items = items.where("unit_price > 0").select(
        "order_id", "line_no", "sku", "unit_price"
    )
    price = col("unit_price")
    median = col("median_price")
    return (
        lookup_join(
            priced_items, materialize(median_prices(priced_items), "medians"), ["sku"]
        )
        .where((price >= median * factor) | (price * factor <= median))
        .select(*priced_items.columns, "median_price")
    )
