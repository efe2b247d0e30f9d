"""Merging the change feeds into the warehouse.

Beside the merged table, each job keeps the messages it could not use in `<table>_set_aside` and what it changed last
in `<table>_changes`. All three are published together.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.operators.frames import cached
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.merge import apply_changes, find_changes, label_change_types
from tallyhouse.plans.changes import (
    ENVELOPE,
    judge_customer_messages,
    judge_email_claims,
    judge_order_messages,
    latest_usable,
)
from tallyhouse.plans.validation import DEFAULT_OPTIONS, ValidationOptions
from tallyhouse.schemas import CUSTOMERS, ORDERS, Entity
from tallyhouse.sources.folders import spooled
from tallyhouse.sources.store import StoreTransaction, Snapshot


def changes_table(entity: Entity) -> str:
    """Return the table name for the last merge's changes. Its `marks` entry lists the entity's folders before and after."""
    return f"{entity.name}_changes"


def dead_letter_table(entity: Entity) -> str:
    return f"{entity.name}_set_aside"


def upsert_orders(
    feed_df: DataFrame,
    warehouse: Warehouse,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert the latest valid version of each order in the feed. Returns all orders with a `change` column."""
    with warehouse.change() as txn:
        messages = judge_order_messages(feed_df, txn.base[CUSTOMERS.name], options)
        with cached(messages.rows):
            write_dead_letters(txn, ORDERS, messages.rejected(*ENVELOPE))
            _merge(txn, ORDERS, latest_usable(messages))
        return _with_change_labels(txn.commit(), ORDERS)


def upsert_customers(
    feed_df: DataFrame,
    warehouse: Warehouse,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert customers like `upsert_orders`, rejecting any version that would duplicate another account's email."""
    with warehouse.change() as txn:
        messages = judge_customer_messages(feed_df, options)
        email_validation = judge_email_claims(messages, txn.base[CUSTOMERS.name])
        with spooled(email_validation.typed) as materialized_df:
            email_validation = replace(email_validation, typed=materialized_df)
            write_dead_letters(
                txn,
                CUSTOMERS,
                messages.rejected(*ENVELOPE).union(
                    email_validation.rejected(*ENVELOPE)
                ),
            )
            _merge(txn, CUSTOMERS, email_validation.clean())
        return _with_change_labels(txn.commit(), CUSTOMERS)


def write_dead_letters(
    txn: StoreTransaction, entity: Entity, rejected_df: DataFrame
) -> None:
    """Append rejected messages to the dead-letter table, deduplicating across redeliveries and reruns."""
    table = dead_letter_table(entity)
    rejected_df = rejected_df.distinct()
    txn.append(
        table,
        (
            anti_join(rejected_df, txn.base[table], ["message_id"])
            if table in txn.base
            else rejected_df
        ),
    )


def _merge(txn: StoreTransaction, entity: Entity, incoming_df: DataFrame) -> None:
    """Upsert incoming rows, rewriting only the folders that contain an updated row."""
    table = entity.name
    key = entity.key
    folders_before = txn.tables[entity.name].folders
    changes_df = txn.replace(
        changes_table(entity), find_changes(txn.base[table], incoming_df, key)
    )
    if not changes_df.isEmpty():
        affected_folders = txn.base.folders_holding(
            table, changes_df.where("change = 'updated'").select(*key)
        )
        txn.detach(table, affected_folders)
        txn.append(
            table,
            apply_changes(txn.base.read(table, affected_folders), changes_df, key),
        )
    txn.marks[changes_table(entity)] = {
        "before": list(folders_before),
        "after": list(txn.tables[table].folders),
    }


def _with_change_labels(snapshot: Snapshot, entity: Entity) -> DataFrame:
    return label_change_types(
        snapshot[entity.name], snapshot[changes_table(entity)], entity.key
    )
