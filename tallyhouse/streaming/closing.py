"""Daily close: each day's metrics are published once and are then immutable.

The job's watermark is the latest `sent_at` seen. A day closes when the watermark reaches the end of the day plus the
grace period. An order is frozen when the earliest day it was ever booked on closes, and its latest version at that
point is counted. Valid messages for a closed day or a frozen order go to a late messages table, so none are lost.

Micro-batches only stage messages, and the watermark advances once the stream has caught up. Messages in the same
backlog therefore never cause each other to be late, regardless of batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    unix_micros,
    when,
)

from tallyhouse.functions.numbers import coalesce_money_to_zero
from tallyhouse.functions.times import to_micros, utc_date, utc_midnight
from tallyhouse.operators.dedup import deduplicate_stream
from tallyhouse.operators.frames import cached, union_with_label
from tallyhouse.operators.joins import flag_matching, lookup_join, filter_by_key_ranges
from tallyhouse.plans.changes import ENVELOPE, judge_order_messages, latest
from tallyhouse.plans.validation import DEFAULT_OPTIONS, ValidationOptions
from tallyhouse.plans.views import daily_figures
from tallyhouse.schemas import ORDERS
from tallyhouse.sources.folders import spooled
from tallyhouse.sources.store import StoreTransaction, Snapshot, TableStore
from tallyhouse.streaming.sink import Lookup, resolve_lookup, start_stream

RECEIVED_MESSAGES = "received_messages"
CLOSED_DAYS = "closed_days"
CLOSED_ORDERS = "closed_orders"
OPEN_ORDERS = "open_orders"
LATE_MESSAGES = "late_messages"
UNUSABLE_MESSAGES = "unusable_messages"

GRACE_PERIOD = timedelta(days=3)

# Marker keys for the current and pending watermarks. Like `closes` and `freezes`, their values are epoch microseconds.
_CLOCK = "closing_clock"
_NEWEST = "newest_received"


def close_days(
    feed: DataFrame,
    customers: Lookup,
    store: TableStore,
    grace: timedelta = GRACE_PERIOD,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> Snapshot:
    """Ingest all available messages from the `feed` stream, then close the days whose grace period has ended.

    Run this whenever days should be checked for closing; each run resumes where the previous one stopped.
    """

    def process_batch(batch_df: DataFrame, txn: StoreTransaction) -> None:
        if (
            max_sent_at := batch_df.agg(unix_micros(F.max("sent_at"))).first()[0]
        ) is not None:
            txn.marks[_NEWEST] = max(max_sent_at, txn.marks.get(_NEWEST, max_sent_at))
        messages = judge_order_messages(batch_df, resolve_lookup(customers), options)
        with cached(messages.rows):
            txn.append_all(
                {
                    RECEIVED_MESSAGES: messages.clean(*ENVELOPE),
                    UNUSABLE_MESSAGES: messages.rejected(*ENVELOPE),
                }
            )

    start_stream(
        deduplicate_stream(feed, "message_id"), store, "close_days", process_batch
    ).awaitTermination()
    with store.change() as txn:
        if RECEIVED_MESSAGES in txn.base and txn.tables[RECEIVED_MESSAGES].folders:
            _process_received_messages(txn, grace)
            txn.commit()
    return store.snapshot()


def _process_received_messages(txn: StoreTransaction, grace: timedelta) -> None:
    if watermarks := [txn.marks[key] for key in (_CLOCK, _NEWEST) if key in txn.marks]:
        txn.marks[_CLOCK] = max(watermarks)
    close_time = unix_micros(utc_midnight(utc_date("order_ts") + 1)) + to_micros(grace)
    valid_df = txn.base[RECEIVED_MESSAGES].withColumns(
        {"closes": close_time, "freezes": close_time}
    )
    with spooled(_flag_late(valid_df, txn.base)) as flagged_df:
        latest_orders_df = latest(flagged_df.where("NOT late"), "order_id").select(
            *valid_df.columns
        )
        is_closed = col("closes") <= lit(txn.marks.get(_CLOCK))
        txn.clear(RECEIVED_MESSAGES)
        txn.clear(OPEN_ORDERS)
        txn.append_all(
            {
                OPEN_ORDERS: latest_orders_df.where(~is_closed),
                CLOSED_ORDERS: latest_orders_df.where(is_closed).select(
                    *ORDERS.columns
                ),
                CLOSED_DAYS: daily_figures(latest_orders_df.where(is_closed)),
                LATE_MESSAGES: flagged_df.where("late").select(
                    *ORDERS.columns, *ENVELOPE, "closes"
                ),
            }
        )


def _flag_late(incoming_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Union incoming order versions with the open orders, adding each order's `freezes` time and a `late` flag.

    Lateness is based on the later of the version's `sent_at` and the previous run's watermark.
    """
    if _CLOCK in snapshot.marks:
        incoming_df = flag_matching(
            incoming_df,
            filter_by_key_ranges(snapshot[CLOSED_ORDERS], incoming_df, "order_id"),
            ORDERS.key,
            "counted",
        )
        incoming_df = incoming_df.withColumn(
            "seen", greatest(unix_micros("sent_at"), lit(snapshot.marks[_CLOCK]))
        )
        versions_df = incoming_df.unionByName(
            _init_tracking_columns(snapshot[OPEN_ORDERS])
        )
    else:
        versions_df = _init_tracking_columns(incoming_df)
    before_close_df = versions_df.where("seen < closes AND NOT counted")
    freeze_times_df = before_close_df.groupBy("order_id").agg(
        F.min("freezes").alias("freezes")
    )
    is_on_time = expr("seen < closes AND seen < freezes AND NOT counted")
    return lookup_join(
        versions_df.drop("freezes"), freeze_times_df, ["order_id"], "left"
    ).withColumn("late", ~is_on_time)


def _init_tracking_columns(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumns(
        {"counted": lit(False), "seen": unix_micros("sent_at")}
    )


def get_daily_close_status(snapshot: Snapshot) -> DataFrame:
    """Return each order date's `state` (`closed` or `open`), current metrics and late message count."""
    daily_df = union_with_label(
        {"closed": snapshot[CLOSED_DAYS], "open": daily_figures(snapshot[OPEN_ORDERS])},
        "state",
    )
    late_counts_df = (
        snapshot[LATE_MESSAGES]
        .groupBy(utc_date("order_ts").alias("order_date"))
        .agg(count("*").alias("late_messages"), F.max("closes").alias("closes"))
    )
    fallback_state = when(
        col("closes") <= lit(snapshot.marks.get(_CLOCK)), "closed"
    ).otherwise("open")
    return daily_df.join(late_counts_df, "order_date", "full").select(
        "order_date",
        coalesce("state", fallback_state).alias("state"),
        coalesce("orders_count", lit(0)).alias("orders_count"),
        coalesce_money_to_zero("total_revenue").alias("total_revenue"),
        "average_order_value",
        coalesce("late_messages", lit(0)).alias("late_messages"),
    )
