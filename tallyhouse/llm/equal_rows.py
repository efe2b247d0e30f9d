"""Helpers for exact duplicate rows, including the ID. These cause skew because they always hash to the same task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, struct

from tallyhouse.llm.storage import SaveFn
from tallyhouse.operators.sizing import get_shuffle_partitions


def distinct_texts(docs: DataFrame, save: SaveFn) -> DataFrame:
    """Return the distinct (`doc_id`, `text`) pairs. Only texts with a duplicate ID are shuffled."""
    texts = docs.select("doc_id", "text")
    join_key = struct("doc_id")
    duplicate_ids = save(
        texts.groupBy("doc_id")
        .count()
        .where("count > 1")
        .select(join_key.alias("shared_id")),
        "shared-ids",
    )
    if duplicate_ids.isEmpty():
        return texts
    unique_id_rows, duplicate_id_rows = (
        texts.join(duplicate_ids, join_key == col("shared_id"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_id_rows.union(duplicate_id_rows.distinct())


def number_duplicate_rows(
    df: DataFrame, output_col: str, chunk_rows: int = 2**16
) -> DataFrame:
    """Number each set of identical rows from 0 in `output_col`, independent of input order and partitioning.

    Intended for narrow rows. Duplicates are counted before the shuffle and expanded after it in chunks of `chunk_rows`.
    """
    counts = df.groupBy(*df.columns).agg((count("*") - 1).alias("_last"))
    chunks = counts.withColumn(
        "_first", explode(sequence(lit(0), "_last", lit(chunk_rows)))
    )
    overflow_chunks = chunks.where("_first > 0").repartition(
        get_shuffle_partitions(df), *df.columns, "_first"
    )
    row_numbers = sequence("_first", least("_last", col("_first") + chunk_rows - 1))
    return (
        chunks.where("_first = 0")
        .union(overflow_chunks)
        .select(*df.columns, explode(row_numbers).alias(output_col))
    )
