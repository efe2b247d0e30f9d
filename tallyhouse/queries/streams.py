"""Queries that run a streaming job until all available input is processed, then return the resulting table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.queries.scratch import create_empty_store
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming import closing, customers, landing, orders


def _run_available_now(
    start: Callable[..., StreamingQuery], *inputs: DataFrame
) -> Snapshot:
    store = create_empty_store(inputs[0].sparkSession)
    start(*inputs, store).awaitTermination()
    return store.snapshot()


def _orders_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "order_feed"), read_table(
        spark, data_dir, "stored_customers"
    )


def stream_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order messages and route each one to the clean or rejected table."""
    return orders.read_routed_messages(
        _run_available_now(
            orders.route_messages, *_orders_and_customers(spark, data_dir)
        )
    )


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order updates and return each order's current state."""
    return orders.read_current_orders(
        _run_available_now(orders.track_orders, *_orders_and_customers(spark, data_dir))
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily order count, revenue and average order value as late orders and corrections arrive."""
    return _run_available_now(
        orders.track_orders, *_orders_and_customers(spark, data_dir)
    )[orders.DAILY_FIGURES]


def stream_close_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize daily metrics after a three-day grace period and count the messages that arrived too late."""
    return closing.get_daily_close_status(
        closing.close_days(
            *_orders_and_customers(spark, data_dir), create_empty_store(spark)
        )
    )


def stream_earliest_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the earliest sign-up per email, allowing for arbitrarily late records."""
    feed = stream_table(spark, data_dir, "customer_feed")
    return customers.EARLIEST_SIGNUPS.read(
        _run_available_now(customers.track_earliest_signups, feed)
    )


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly rejection rate of customer messages, with an alert when it exceeds 5%."""
    feed = stream_table(spark, data_dir, "customer_feed")
    return customers.HOURLY_REJECTS.read(
        _run_available_now(customers.watch_rejects, feed)
    )


def stream_await_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching stored customer, and whether the customer record arrived within a day."""
    feeds = [
        stream_table(spark, data_dir, name) for name in ("order_feed", "customer_feed")
    ]
    stored_customers = read_table(spark, data_dir, "stored_customers")
    return customers.read_held_orders(
        _run_available_now(customers.await_customers, *feeds, stored_customers)
    )


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the records from each landing file and return the ledger of processed files."""
    return _run_available_now(
        landing.stage_files, stream_table(spark, data_dir, "landing_files")
    )[landing.FILE_LEDGER]
