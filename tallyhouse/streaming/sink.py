"""Exactly-once streaming sink for a table store.

Each micro-batch commits its table changes atomically with its batch id. If Spark replays the batch after a
restart, the id is already recorded and the write is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import semi_join, filter_by_key_ranges
from tallyhouse.session import set_if_unset
from tallyhouse.sources.folders import spooled
from tallyhouse.sources.store import StoreTransaction, Snapshot, TableStore

# A lookup table for validating batches: a static DataFrame, or a function that reloads it for each batch.
Lookup = DataFrame | Callable[[], DataFrame]

# Late messages are never dropped, so state outgrows the heap and is too large to upload in full after each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a stream temporarily changes the session config, so streams start one at a time.
_STREAM_START_LOCK = Lock()

_COMMIT_COLUMN = "_commit"


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, StoreTransaction], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls `process_batch(batch_df, txn)` for each micro-batch and commits the transaction.

    The stream runs every `trigger_interval` (such as `1 minute`) or, if unset, stops after processing the available
    data. Its checkpoint is kept in the store, so restarting it under the same name resumes it.
    """
    marker_key = batch_marker_key(name)
    checkpoint_dir = f"streams/{name}"
    if marker_key in store.snapshot().marks and not store.folder.exists(checkpoint_dir):
        raise FileNotFoundError(
            f"The checkpoint of {name} is gone. Rebuild its tables in a new location."
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch first runs stateful operators exactly once, which is required even on replay. Reading
        # it back in the caller's session enables adaptive query execution and gives accurate size statistics.
        with spooled(batch_df, store.spark) as materialized_df, store.change() as txn:
            last_batch_id = txn.marks.get(marker_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is at batch {batch_id}, but its tables hold batch {last_batch_id}."
                )
            if batch_id > last_batch_id:
                txn.marks[marker_key] = batch_id
                process_batch(materialized_df, txn)
                txn.commit()
        store.compact()

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.folder / checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _STREAM_START_LOCK, _state_settings(stream_df.sparkSession):
        return writer.foreachBatch(on_batch).start()


def batch_marker_key(name: str) -> str:
    """Return the marker key for a stream's latest batch id. The marker is set before that batch is processed."""
    return f"last_batch_of_{name}"


def resolve_lookup(lookup: Lookup) -> DataFrame:
    return lookup() if callable(lookup) else lookup


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    applied_keys = set_if_unset(spark, STATE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, which avoids a full rewrite for every batch.

    New rows are appended with their commit version, and readers take the latest row per key. Compaction drops
    superseded rows once the table has doubled in size, so each row is rewritten only a few times on average. Rows are
    sorted by the lookup column `found_by`, so a batch reads only the key ranges it needs.
    """

    name: str
    key: Sequence[str]
    found_by: str | None = None

    def read(self, snapshot: Snapshot, batch_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those matching `batch_df` on `found_by`, which must be immutable."""
        df = snapshot[self.name]
        if batch_df is not None:
            df = semi_join(
                filter_by_key_ranges(df, batch_df, self.found_by),
                batch_df,
                [self.found_by],
            )
        return self._newest(df).drop(_COMMIT_COLUMN)

    def upsert(self, txn: StoreTransaction, df: DataFrame) -> None:
        """Upsert the rows of `df`, which must have unique keys."""
        df = df.withColumn(_COMMIT_COLUMN, lit(txn.base.version + 1).cast("bigint"))
        row_counts = txn.marks.setdefault(
            f"size_of_{self.name}", {"compacted": 0, "appended": 0}
        )
        if self.name not in txn.base:
            row_counts.update(
                compacted=txn.append(self.name, self._in_order(df)).count()
            )
        elif row_counts["appended"] > row_counts["compacted"]:
            merged_df = self._newest(txn.base[self.name].unionByName(df))
            row_counts.update(
                compacted=txn.replace(self.name, self._in_order(merged_df)).count(),
                appended=0,
            )
        else:
            row_counts["appended"] += txn.append(self.name, self._in_order(df)).count()

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, [desc(_COMMIT_COLUMN)])

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.found_by, *self.key) if self.found_by else df
