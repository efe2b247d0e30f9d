"""Incrementally load messages sent since the last run, using a high-water mark on `sent_at`.

Late-arriving messages with a `sent_at` at or before the mark are skipped. If data can be late, use `merge` or a stream.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_micros

from tallyhouse.functions.numbers import coalesce_money_to_zero
from tallyhouse.functions.times import EPOCH, time_literal, utc_week
from tallyhouse.jobs.merge import write_dead_letters
from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.operators.frames import cached
from tallyhouse.operators.joins import anti_join
from tallyhouse.plans.changes import ENVELOPE, judge_order_messages, latest_usable
from tallyhouse.plans.validation import DEFAULT_OPTIONS, ValidationOptions
from tallyhouse.schemas import CUSTOMERS, ORDERS
from tallyhouse.session import run_in_parallel

HIGH_WATER_MARK = "orders_loaded_until"


class IncrementalLoadResult(NamedTuple):
    messages_read: int
    orders_added: int
    revenue_added: Decimal
    table_rows: int
    last_loaded_at: datetime


def load_new_orders(
    feed_df: DataFrame,
    warehouse: Warehouse,
    before: datetime | None = None,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> IncrementalLoadResult | None:
    """Append new orders from messages sent after the high-water mark and, if given, earlier than `before`.

    Existing orders are never updated. The mark advances in the same commit as the rows, so a rerun or restart finds
    no new messages and returns None.
    """
    with warehouse.change() as txn:
        if high_water_mark := txn.marks.get(HIGH_WATER_MARK):
            feed_df = feed_df.where(
                col("sent_at") > time_literal(datetime.fromisoformat(high_water_mark))
            )
        if before:
            feed_df = feed_df.where(col("sent_at") < time_literal(before))

        messages = judge_order_messages(feed_df, txn.base[CUSTOMERS.name], options)
        with cached(messages.rows) as batch_df:
            messages_read, max_sent_at_micros = batch_df.agg(
                count_distinct("message_id"), unix_micros(F.max("sent_at"))
            ).first()
            if not messages_read:
                return None
            existing_df = txn.base[ORDERS.name]
            new_orders_df = anti_join(
                latest_usable(messages).drop(*ENVELOPE), existing_df, ORDERS.key
            )
            agg_exprs = [count("*"), coalesce_money_to_zero(F.sum("total_amount"))]
            (orders_added, revenue_added), existing_count, _ = run_in_parallel(
                feed_df.sparkSession,
                [
                    lambda: txn.append(ORDERS.name, new_orders_df)
                    .agg(*agg_exprs)
                    .first(),
                    existing_df.count,
                    lambda: write_dead_letters(
                        txn, ORDERS, messages.rejected(*ENVELOPE)
                    ),
                ],
            )

        last_loaded_at = EPOCH + timedelta(microseconds=max_sent_at_micros)
        txn.marks[HIGH_WATER_MARK] = last_loaded_at.isoformat()
        txn.commit()
    return IncrementalLoadResult(
        messages_read,
        orders_added,
        revenue_added,
        existing_count + orders_added,
        last_loaded_at,
    )


def backfill_by_week(
    feed_df: DataFrame,
    warehouse: Warehouse,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> dict[date, IncrementalLoadResult]:
    """Run one incremental load per UTC week in the feed. Returns results for weeks with new messages, keyed by Monday."""
    week_starts = sorted(
        row[0] for row in feed_df.select(utc_week("sent_at")).distinct().collect()
    )
    results = {}
    for week_start in week_starts:
        week_end = datetime.combine(
            week_start + timedelta(weeks=1), time.min, timezone.utc
        )
        if result := load_new_orders(feed_df, warehouse, week_end, options):
            results[week_start] = result
    return results
