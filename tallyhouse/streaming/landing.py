"""Incremental file ingestion from the landing area."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import cached, union_all
from tallyhouse.operators.joins import anti_join
from tallyhouse.schemas import ENTITIES, MALFORMED, Entity
from tallyhouse.sources.landing import (
    empty_landing_files,
    known_files,
    landed_records,
    stream_landing_folder,
)
from tallyhouse.sources.store import StoreTransaction, TableStore
from tallyhouse.streaming.sink import Lookup, resolve_lookup, start_stream

FILE_LEDGER = "file_ledger"


def staging_table_name(entity: Entity) -> str:
    return f"staged_{entity.name}"


def stage_files(
    files: DataFrame,
    store: TableStore,
    every: str | None = None,
    unseen: Lookup | None = None,
) -> StreamingQuery:
    """Append each new file's records, as strings, to its entity's staging table, and record the file in the ledger.

    If any record is malformed, none of that file's records are staged. Paths already in the ledger are skipped.
    `unseen` supplies files that the streaming source does not emit; any new ones are added to each micro-batch.
    """

    def process_batch(batch_df: DataFrame, txn: StoreTransaction) -> None:
        _stage_batch(
            (
                batch_df
                if unseen is None
                else batch_df.unionByName(known_files(resolve_lookup(unseen)))
            ),
            txn,
        )

    return start_stream(known_files(files), store, "stage_files", process_batch, every)


def stage_folder(
    folder: str, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Run `stage_files` on a landing folder, including zero-byte files. Files must be delivered atomically."""
    list_empty_files = partial(empty_landing_files, store.spark, folder)
    return stage_files(
        stream_landing_folder(store.spark, folder), store, every, list_empty_files
    )


def _stage_batch(files: DataFrame, txn: StoreTransaction) -> None:
    if FILE_LEDGER in txn.base:
        files = anti_join(files, txn.base[FILE_LEDGER], ["file_path"])
    with ExitStack() as stack:
        records = {
            staging_table_name(e): stack.enter_context(cached(landed_records(files, e)))
            for e in ENTITIES
        }
        flags_df = union_all(
            df.select("file_path", MALFORMED) for df in records.values()
        )
        malformed_files_df = txn.append(
            FILE_LEDGER, _build_file_ledger(files, flags_df)
        ).where("malformed_count > 0")
        valid_records = {
            table: anti_join(df, malformed_files_df, ["file_path"]).drop(MALFORMED)
            for table, df in records.items()
        }
        txn.append_all(valid_records)


def _build_file_ledger(files: DataFrame, records_df: DataFrame) -> DataFrame:
    counts_df = records_df.groupBy("file_path").agg(
        count("*").alias("record_count"), count_if(MALFORMED).alias("malformed_count")
    )
    return (
        files.drop("content")
        .join(counts_df, "file_path", "left")
        .fillna(0)
        .withColumn("staged_count", expr("IF(malformed_count = 0, record_count, 0)"))
    )
