"""Partition and sort orders for lookups by time and by customer, as a substitute for database indexes.

Partitioning by UTC month enables partition pruning for time lookups. Each file is sorted by customer and time, so
Parquet statistics enable data skipping for customer lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.times import month_label
from tallyhouse.schemas import ORDERS
from tallyhouse.sources.store import TableStore

TABLE = "orders_by_month"
MONTH = "order_month"

_SORT_COLUMNS = (MONTH, "customer_id", "order_ts", "order_id")


def write_month_partitions(
    orders_df: DataFrame, store: TableStore, months: Sequence[str] | None = None
) -> None:
    """Overwrite the whole table, or only the given month partitions (`YYYY-MM`), leaving the others untouched."""
    df = _with_month(orders_df)
    if months is not None:
        df = df.where(col(MONTH).isin(list(months)))
    with store.change() as txn:
        # Range partitioning spreads a skewed month or customer across tasks and gives each file its own customer range.
        sorted_df = df.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
        sorted_df.write.partitionBy(MONTH).parquet(txn.folder / TABLE)

        txn.attach(TABLE, ORDERS.schema)
        txn.detach(TABLE, _filter_month_partitions(txn.tables[TABLE].folders, months))
        written_partitions = [
            name for name in txn.folder.names(TABLE) if name.startswith(MONTH)
        ]
        txn.attach(
            TABLE,
            ORDERS.schema,
            *[txn.folder / f"{TABLE}/{name}" for name in written_partitions],
        )
        txn.commit()


def read_month_partitions(
    store: TableStore, months: Sequence[str] | None = None
) -> DataFrame:
    """Read orders for the given months (all by default), including `order_month`. Other partitions are not scanned."""
    snapshot = store.snapshot()
    return _with_month(
        snapshot.read(
            TABLE, _filter_month_partitions(snapshot.tables[TABLE].folders, months)
        )
    )


def _with_month(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumn(MONTH, month_label("order_ts"))


def _filter_month_partitions(
    folders: Sequence[str], months: Sequence[str] | None
) -> list[str]:
    return [
        folder
        for folder in folders
        if months is None or folder.rpartition("=")[2] in months
    ]
