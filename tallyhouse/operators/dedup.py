"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when, xxhash64

from tallyhouse.operators.joins import split_by_possible_match
from tallyhouse.operators.sizing import is_broadcastable


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark also applies the limit map-side, so a hot key shuffles one row per task."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def flag_first(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    flag: str,
    among: Column | None = None,
) -> DataFrame:
    """Add a boolean column `flag` that is true only for each key's first row satisfying `among`.

    Duplicates stay in the output, so they cannot be dropped before the shuffle. Instead, rows are ranked in two stages:
    first per key and input partition, then per key among the top-ranked rows only. All other rows stay salted by input
    partition, so no task receives an entire key, even if all of its rows are identical.
    """
    is_eligible = lit(True) if among is None else coalesce(among, lit(False))
    salted_window = Window.partitionBy(*key, flag, "_heat").orderBy(*order)
    is_first = col(flag) & (F.row_number().over(salted_window) == 1)
    return (
        df.withColumn(flag, is_eligible)
        .withColumn("_heat", spark_partition_id())
        .withColumn(flag, is_first)
        .withColumn("_heat", when(~col(flag), col("_heat")))
        .withColumn(flag, is_first)
        .drop("_heat")
    )


def flag_first_sparse_duplicates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    flag: str,
    among: Column,
) -> DataFrame:
    """Variant of `flag_first` for wide rows with few duplicates. Scans the input three times but shuffles few rows.

    Key hashes are counted first. A row with a unique hash has no duplicate and skips the shuffle. The remaining rows
    are ranked within their actual keys, so hash collisions do not affect the result.
    """
    if is_broadcastable(df):
        return flag_first(df, key, order, flag, among)
    hashed = df.withColumn("_hash", xxhash64(*key))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    possible_duplicates, unique_rows = (
        part.drop("_hash") for part in split_by_possible_match(hashed, duplicate_hashes)
    )
    flagged_unique = unique_rows.withColumn(flag, coalesce(among, lit(False)))
    return flag_first(possible_duplicates, key, order, flag, among).unionByName(
        flagged_unique
    )


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Apply `dropDuplicates` to a stream that may contain heavily duplicated rows.

    In streaming, Spark shuffles every duplicate to the task that holds its key's state. Deduplicating each Arrow batch
    first reduces a hot key to one row in ten thousand.
    """
    key_cols = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )
