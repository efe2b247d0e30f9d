"""Streaming jobs over customer messages. As with orders, late data is never dropped and arrival order has no effect."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import micros_between, to_micros
from tallyhouse.operators.dedup import deduplicate_stream
from tallyhouse.operators.frames import cached, union_with_label
from tallyhouse.operators.joins import flag_matching, lookup_join, anti_join
from tallyhouse.plans.validation import (
    DEFAULT_OPTIONS,
    ValidationOptions,
    prevalidate_customers,
)
from tallyhouse.schemas import REASON
from tallyhouse.sources.store import StoreTransaction, Snapshot, TableStore
from tallyhouse.streaming.sink import (
    KeyedTable,
    Lookup,
    resolve_lookup,
    batch_marker_key,
    start_stream,
)

EARLIEST_SIGNUPS = KeyedTable("earliest_signups", ["email"])
HOURLY_REJECTS = KeyedTable("hourly_rejects", ["hour_start"])
ALERT_LOG = "reject_alerts"
CUSTOMERS_FIRST_SEEN = KeyedTable(
    "customers_first_heard", ["customer_id"], found_by="customer_id"
)
HELD_ORDERS = KeyedTable("held_orders", ["message_id"], found_by="customer_id")


def track_earliest_signups(
    feed: DataFrame,
    store: TableStore,
    options: ValidationOptions = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the earliest signup and the distinct message and account counts for each email.

    Streaming does not support distinct aggregations, and collected sets would grow without bound for a placeholder
    email. Instead, each message is unpivoted into a message row and an account row, which are deduplicated and counted.
    """
    signups_df = prevalidate_customers(feed, options).clean("message_id")
    unpivoted_df = signups_df.selectExpr(
        "email",
        "struct(signup_date, customer_id IS NULL AS lacks_id, customer_id, message_id) AS claim",
        "stack(2, 'message', message_id, 'account', customer_id) AS (kind, token)",
    )
    earliest_df = (
        deduplicate_stream(
            unpivoted_df.where("token IS NOT NULL"), "email", "kind", "token"
        )
        .groupBy("email")
        .agg(
            F.min("claim").alias("winner"),
            count_if(col("kind") == "message").alias("message_count"),
            count_if(col("kind") == "account").alias("account_count"),
        )
        .select("*", "winner.*")
        .select(
            "email",
            "customer_id",
            "signup_date",
            "message_id",
            "message_count",
            "account_count",
        )
    )
    return start_stream(
        earliest_df,
        store,
        "earliest_signups",
        lambda df, txn: EARLIEST_SIGNUPS.upsert(txn, df),
        every,
        "update",
    )


def watch_rejects(
    feed: DataFrame, store: TableStore, percent: int = 5, every: str | None = None
) -> StreamingQuery:
    """Maintain the message reject rate per UTC hour, with an alert while it exceeds `percent`.

    Every update to an hour that is alerting, or was alerting before the update, is logged with its `batch` ID.
    """
    validated_df = prevalidate_customers(feed).rows.select(
        "message_id", "sent_at", REASON
    )
    hourly_df = (
        deduplicate_stream(validated_df, "message_id")
        .groupBy(window("sent_at", "1 hour"))
        .agg(
            count("*").alias("message_count"),
            count_if(col(REASON) == "invalid_email_format").alias("bad_email"),
            count_if(col(REASON) == "invalid_signup_date").alias("bad_date"),
        )
        .select(
            col("window.start").alias("hour_start"),
            "message_count",
            "bad_email",
            "bad_date",
        )
    )
    rejected = col("bad_email") + col("bad_date")
    total = col("message_count")
    hourly_df = hourly_df.withColumns(
        {"reject_rate": rejected / total, "alert": rejected * 100 > total * percent}
    )

    def process_batch(batch_df: DataFrame, txn: StoreTransaction) -> None:
        HOURLY_REJECTS.upsert(txn, batch_df)
        previous_df = (
            HOURLY_REJECTS.read(txn.base)
            if HOURLY_REJECTS.name in txn.base
            else batch_df.limit(0)
        )
        alerts_df = flag_matching(
            batch_df, previous_df.where("alert"), ["hour_start"], "had"
        ).where("alert OR had")
        batch_id = lit(txn.marks[batch_marker_key("watch_rejects")]).cast("bigint")
        txn.append(ALERT_LOG, alerts_df.drop("had").withColumn("batch", batch_id))

    return start_stream(
        hourly_df, store, "watch_rejects", process_batch, every, "update"
    )


def await_customers(
    order_feed: DataFrame,
    customer_feed: DataFrame,
    stored_customers: Lookup,
    store: TableStore,
    patience: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Hold orders whose customer is not stored, and release them if a customer message follows within `patience`.

    The wait is measured in event time (`sent_at`), not arrival time. A stream-stream join would need a watermark, which
    drops late customers, so held orders are kept in a table and re-evaluated whenever their customer is seen.
    """
    columns = ["customer_id", "sent_at"]
    feeds = {
        "order": order_feed.select("message_id", "order_id", *columns),
        "customer": customer_feed.select(*columns),
    }

    def process_batch(batch_df: DataFrame, txn: StoreTransaction) -> None:
        with cached(
            anti_join(batch_df, resolve_lookup(stored_customers), ["customer_id"])
        ) as unmatched_df:
            orders_df = unmatched_df.where("kind = 'order'").select(
                "message_id", "order_id", *columns
            )
            customers_df = unmatched_df.where("kind = 'customer'").select(*columns)
            if HELD_ORDERS.name in txn.base:
                customer_ids_df = batch_df.where("kind = 'customer'").select(
                    "customer_id"
                )
                orders_df = orders_df.union(
                    HELD_ORDERS.read(txn.base, customer_ids_df).select(
                        *orders_df.columns
                    )
                )
                customers_df = customers_df.union(
                    CUSTOMERS_FIRST_SEEN.read(txn.base, batch_df.select("customer_id"))
                )
            first_seen_df = customers_df.groupBy("customer_id").agg(
                F.min("sent_at").alias("sent_at")
            )
            CUSTOMERS_FIRST_SEEN.upsert(
                txn, first_seen_df.where("customer_id IS NOT NULL")
            )
            HELD_ORDERS.upsert(
                txn, _resolve_held_orders(orders_df.distinct(), first_seen_df, patience)
            )

    return start_stream(
        union_with_label(feeds, "kind"), store, "await_customers", process_batch, every
    )


def _resolve_held_orders(
    orders_df: DataFrame, first_seen_df: DataFrame, patience: timedelta
) -> DataFrame:
    joined_df = lookup_join(
        orders_df,
        first_seen_df.withColumnRenamed("sent_at", "heard_at"),
        ["customer_id"],
        "left",
    )
    wait_micros = micros_between("sent_at", "heard_at")
    is_on_time = wait_micros <= to_micros(patience)
    outcome = (
        when(wait_micros <= 0, "known")
        .when(is_on_time, "awaited")
        .otherwise("missing_customer_fk")
    )
    customer_sent_at = when(is_on_time, col("heard_at"))
    return joined_df.select(
        *orders_df.columns,
        outcome.alias("outcome"),
        customer_sent_at.alias("customer_sent_at"),
    )


def read_held_orders(snapshot: Snapshot) -> DataFrame:
    """Return all held orders with their current outcome. Orders that are still pending show `missing_customer_fk`."""
    return HELD_ORDERS.read(snapshot).drop("sent_at")
