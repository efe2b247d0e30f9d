"""Structured Streaming jobs for order messages.

No watermark is set: late messages are always processed, and results are independent of arrival order, redelivery
and micro-batch boundaries. The trade-off is one state entry per message id.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dedup import deduplicate_stream
from tallyhouse.operators.frames import cached, union_all
from tallyhouse.plans.changes import (
    ENVELOPE,
    daily_movements,
    figures_after,
    judge_order_messages,
    move_daily_figures,
)
from tallyhouse.plans.validation import (
    DEFAULT_OPTIONS,
    ValidationOptions,
    validate_orders,
)
from tallyhouse.plans.views import daily_figures
from tallyhouse.schemas import ORDERS, REASON
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.folders import spooled
from tallyhouse.sources.store import StoreTransaction, Snapshot, TableStore
from tallyhouse.streaming.sink import KeyedTable, Lookup, resolve_lookup, start_stream

CLEAN_MESSAGES = "clean_order_messages"
REJECTED_MESSAGES = "rejected_order_messages"
CURRENT_ORDERS = KeyedTable("current_orders", ORDERS.key, found_by="order_id")
DAILY_FIGURES = "daily_figures"


def route_messages(
    feed: DataFrame,
    customers: Lookup,
    store: TableStore,
    options: ValidationOptions = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages, then write valid ones with typed values and invalid ones raw with a rejection reason."""

    def route_batch(batch_df: DataFrame, change: StoreTransaction) -> None:
        validation = validate_orders(batch_df, resolve_lookup(customers), options)
        with cached(validation.rows):
            valid_df = validation.clean(*ENVELOPE)
            rejected_df = validation.rejected(*ENVELOPE)
            change.append_all(
                {CLEAN_MESSAGES: valid_df, REJECTED_MESSAGES: rejected_df}
            )

    return start_stream(
        deduplicate_stream(feed, "message_id"),
        store,
        "route_messages",
        route_batch,
        every,
    )


def read_routed_messages(snapshot: Snapshot) -> DataFrame:
    """Return every routed message with its `outcome`, including typed values for valid messages."""
    value_columns = ["order_ts", "status", "total_amount", "currency"]
    valid_df = snapshot[CLEAN_MESSAGES].select(
        "message_id", "order_id", lit("clean").alias("outcome"), *value_columns
    )
    rejected_df = snapshot[REJECTED_MESSAGES].select(
        "message_id", "order_id", col(REASON).alias("outcome")
    )
    return union_all([valid_df, rejected_df])


def track_orders(
    feed: DataFrame,
    customers: Lookup,
    store: TableStore,
    options: ValidationOptions = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid version of each order and update the daily figures in the same transaction."""

    def upsert_batch(batch_df: DataFrame, change: StoreTransaction) -> None:
        valid_df = judge_order_messages(
            batch_df, resolve_lookup(customers), options
        ).clean(*ENVELOPE)
        versions_df = valid_df.withColumn("version_count", lit(1))
        existing_df = versions_df.limit(0)
        if CURRENT_ORDERS.name in change.base:
            existing_df = CURRENT_ORDERS.read(change.base, batch_df)
        with spooled(
            _merge_order_versions(versions_df.unionByName(existing_df))
        ) as current_df:
            tasks = [
                partial(CURRENT_ORDERS.upsert, change, current_df),
                partial(_update_daily_figures, change, current_df, existing_df),
            ]
            run_in_parallel(store.spark, tasks)

    return start_stream(
        deduplicate_stream(feed, "message_id"),
        store,
        "track_orders",
        upsert_batch,
        every,
    )


def _merge_order_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each order. A late-arriving older version only increments `version_count`."""
    latest_version = max_by(
        struct(*ORDERS.columns, *ENVELOPE), struct("sent_at", "message_id")
    )
    merged_df = versions_df.groupBy("order_id").agg(
        latest_version.alias("newest"), F.sum("version_count").alias("version_count")
    )
    return merged_df.select("newest.*", "version_count")


def _update_daily_figures(
    change: StoreTransaction, current: DataFrame, superseded: DataFrame
) -> None:
    """Add the affected orders' current versions and retract their superseded ones, which may be on other dates."""
    if DAILY_FIGURES in change.base:
        figures_df = figures_after(
            move_daily_figures(
                change.base[DAILY_FIGURES], daily_movements(current, superseded)
            )
        )
    else:
        figures_df = daily_figures(current)
    change.replace(DAILY_FIGURES, figures_df)


def read_current_orders(snapshot: Snapshot) -> DataFrame:
    return CURRENT_ORDERS.read(snapshot).selectExpr(
        *ORDERS.columns, "sent_at AS last_sent_at", "version_count"
    )
