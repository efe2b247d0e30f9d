"""Lookups that the layout of the warehouse's tables keeps cheap.

A lookup by time opens only the folders of its months. The others are left to Parquet's statistics, which skip the pages
of other customers and SKUs because every file is sorted by them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.times import time_literal, utc_midnight
from tallyhouse.schemas import ORDER_ITEMS, ORDERS
from tallyhouse.sources.store import Snapshot, get_partition_period


def get_orders_between(
    snapshot: Snapshot, start_date: date, end_date: date
) -> DataFrame:
    """Return orders whose UTC date is between `start_date` and `end_date`, inclusive."""
    start_month, end_month = (
        day.isoformat()[: len("YYYY-MM")] for day in (start_date, end_date)
    )
    month_by_folder = {
        folder: get_partition_period(folder)
        for folder in snapshot.tables[ORDERS.name].folders
    }
    folders = [
        folder
        for folder, month in month_by_folder.items()
        if month is None or start_month <= month <= end_month
    ]
    start_ts = utc_midnight(time_literal(start_date))
    end_ts = utc_midnight(time_literal(end_date) + 1)
    return snapshot.read(ORDERS.name, folders).where(
        (col("order_ts") >= start_ts) & (col("order_ts") < end_ts)
    )


def get_orders_by_customer(snapshot: Snapshot, customer_id: int | None) -> DataFrame:
    return snapshot[ORDERS.name].where(col("customer_id") == customer_id)


def get_order_items_by_sku(snapshot: Snapshot, sku: str | None) -> DataFrame:
    return snapshot[ORDER_ITEMS.name].where(col("sku") == sku)
