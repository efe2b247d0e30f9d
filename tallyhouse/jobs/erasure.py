"""Erasing customers from the warehouse, with their orders and lines and the raw text of all three in quarantine."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StringType

from tallyhouse.functions.numbers import parse_id
from tallyhouse.functions.text import strip_lower
from tallyhouse.jobs.warehouse import Warehouse
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import flag_matching, semi_join, anti_join
from tallyhouse.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, Tables
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.folders import spooled
from tallyhouse.sources.store import StoreTransaction


class ErasureResult(NamedTuple):
    rows_removed: dict[str, int]
    # Warehouse folders that are no longer referenced by any table but may still contain the erased rows.
    folders_to_clear: list[str]


def erase_customers(warehouse: Warehouse, request_df: DataFrame) -> ErasureResult:
    """Delete the customers whose `customer_id` is in `request_df` from all six tables in a single commit.

    Their orders are deleted, as are the order lines unless a stored order with the same id remains. Quarantined
    customers that share an erased customer's email are also deleted, but other stored customers are not. Unparseable
    ids and empty emails never match. Only folders with matching rows are rewritten, and the operation is idempotent.

    Jobs never delete files from earlier runs, so erasure is only permanent once an operator removes `folders_to_clear`.
    Files adopted from external locations are no longer read, but their owner is responsible for deleting them.
    """
    warehouse.committed()
    with warehouse.change() as change, spooled(
        _select_normalized_keys(request_df, "customer_id").distinct()
    ) as customer_ids_df:
        snapshot = change.base
        with spooled(
            _get_customer_emails(snapshot, customer_ids_df)
        ) as emails_df, spooled(
            _get_order_ids_to_erase(snapshot, customer_ids_df)
        ) as order_ids_df:
            delete_keys = {
                CUSTOMERS.name: {"customer_id": customer_ids_df},
                ORDERS.name: {"customer_id": customer_ids_df},
                ORDER_ITEMS.name: {"order_id": order_ids_df},
                CUSTOMERS.quarantine_table: {
                    "customer_id": customer_ids_df,
                    "email": emails_df,
                },
                ORDERS.quarantine_table: {"customer_id": customer_ids_df},
                ORDER_ITEMS.quarantine_table: {"order_id": order_ids_df},
            }
            deleted_counts = run_in_parallel(
                warehouse.spark,
                [
                    partial(_delete_matching_rows, change, *item)
                    for item in delete_keys.items()
                ],
            )
        if any(deleted_counts):
            change.commit()
    return ErasureResult(
        dict(zip(delete_keys, deleted_counts)), warehouse.unused_folders()
    )


def _normalize_key(df: DataFrame, column: str) -> Column:
    """Normalise an email or id column for comparison, whether it holds typed values or raw text."""
    if column == "email":
        return nullif(strip_lower(column), lit(""))
    return (
        parse_id(col(column))
        if df.schema[column].dataType == StringType()
        else col(column)
    )


def _select_normalized_keys(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*[_normalize_key(df, column).alias(column) for column in columns])


def _get_customer_emails(tables: Tables, customer_ids_df: DataFrame) -> DataFrame:
    return _select_normalized_keys(
        semi_join(tables[CUSTOMERS.name], customer_ids_df, CUSTOMERS.key), "email"
    ).distinct()


def _get_order_ids_to_erase(tables: Tables, customer_ids_df: DataFrame) -> DataFrame:
    """Return the customers' stored and quarantined order ids, excluding any shared with another customer's stored order."""
    table_names = ORDERS.name, ORDERS.quarantine_table
    orders_df = union_all(
        _select_normalized_keys(tables[table], "order_id", "customer_id")
        for table in table_names
    )
    candidate_ids_df = (
        semi_join(orders_df, customer_ids_df, CUSTOMERS.key)
        .select(*ORDERS.key)
        .distinct()
    )
    return anti_join(
        candidate_ids_df,
        anti_join(tables[ORDERS.name], customer_ids_df, CUSTOMERS.key),
        ORDERS.key,
    )


def _delete_matching_rows(
    change: StoreTransaction, table: str, doomed: Mapping[str, DataFrame]
) -> int:
    """Delete rows that match on any column in `doomed` (column name -> values to delete) and return their count."""

    def filter_rows(df: DataFrame, erased: bool) -> DataFrame:
        flagged_df = df.withColumn("erased", lit(False))
        for column, keys_df in doomed.items():
            flagged_df = flag_matching(
                flagged_df.withColumn("key", _normalize_key(df, column)),
                keys_df.toDF("key"),
                ["key"],
                "found",
            )
            flagged_df = flagged_df.withColumn(
                "erased", col("erased") | col("found")
            ).drop("key", "found")
        return flagged_df.where(col("erased") == erased).select(*df.columns)

    if deleted_count := filter_rows(change.base[table], erased=True).count():
        affected_folders = change.base.folders_where(
            table, partial(filter_rows, erased=True)
        )
        change.detach(table, affected_folders)
        change.append(
            table, filter_rows(change.base.read(table, affected_folders), erased=False)
        )
    return deleted_count
