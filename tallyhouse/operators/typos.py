"""Similarity join for strings at an edit distance of exactly one, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, make_valid_utf8, struct

from tallyhouse.sources.folders import materialize

# Base of the polynomial hash, modulo 2**64. It is odd, so it has a modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15


def find_one_edit_pairs(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Return the pairs of strings that differ by inserting, deleting or substituting one code point.

    `text_col` and `id_col` must each be unique. The result has both columns with the suffixes `_a` and `_b`, where `_a`
    is the string that sorts first.

    Each string is hashed in full (gap 0) and with each code point deleted (`gap` is the deleted position). Two strings
    differ by a substitution if their variants match at the same gap, and by an insertion if a deletion variant matches
    a full string. Every joined pair is therefore a result, and the number of strings per hash is bounded by the
    alphabet size, not the table size. Only hashes and IDs are shuffled.
    """
    texts = materialize(
        df.select(col(id_col).alias("id"), col(text_col).alias("text")), "texts"
    )
    hashes = _deletion_hashes(texts)
    hash_window = Window.partitionBy("hash")
    is_shared = F.min("id").over(hash_window) != F.max("id").over(hash_window)
    shared_hashes = materialize(
        hashes.withColumn("shared", is_shared).where("shared").drop("shared"), "hashes"
    )

    other_hashes = shared_hashes.toDF("other_id", "other_gap", "hash")
    substitutions = shared_hashes.join(other_hashes, "hash").where(
        "gap = other_gap AND id < other_id"
    )
    insertions = shared_hashes.join(other_hashes, "hash").where(
        "gap = 0 AND other_gap > 0"
    )
    min_gaps = F.min("gap").alias("gap"), F.min("other_gap").alias("other_gap")
    candidates = (
        substitutions.union(insertions).groupBy("id", "other_id", "hash").agg(*min_gaps)
    )

    # Compare the actual deletion variants to rule out hash collisions.
    deletion_sql = (
        "concat(left({0}text, {0}gap - 1), substr({0}text, {0}gap + 1))".format
    )
    pairs = (
        candidates.join(texts, "id")
        .join(texts.toDF("other_id", "other_text"), "other_id")
        .where(f"{deletion_sql('')} = {deletion_sql('other_')}")
    )
    sides = [
        struct("text", "id"),
        struct(col("other_text").alias("text"), col("other_id").alias("id")),
    ]
    first = least(*sides)
    second = greatest(*sides)
    return pairs.select(
        first["text"].alias(f"{text_col}_a"),
        second["text"].alias(f"{text_col}_b"),
        first["id"].alias(f"{id_col}_a"),
        second["id"].alias(f"{id_col}_b"),
    )


def _deletion_hashes(texts: DataFrame) -> DataFrame:
    """Return a `hash` per `id` and deletion position (`gap`), computed in linear time from prefix and suffix sums."""
    base = _HASH_BASE
    base_inverse = pow(_HASH_BASE, -1, 2**64)

    def hash_deletion_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A leading NUL represents gap 0 (no deletion) and contributes nothing to the sums.
            padded = ["\0" + text for text in batch["text"].to_pylist()]
            lengths = np.array([len(text) for text in padded])
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            end_offsets = np.cumsum(lengths)
            start_offsets = (end_offsets - lengths)[row_indices]
            positions = (np.arange(len(row_indices)) - start_offsets).astype(np.int32)
            code_points = np.frombuffer(
                "".join(padded).encode("utf-32-le"), np.uint32
            ) + (positions > 0)
            terms = (
                code_points
                * np.cumprod(np.full(lengths.max(), base, np.uint64))[positions]
            )
            sums = np.cumsum(terms)
            prefix_sums = sums - terms - sums[start_offsets]
            suffix_sums = sums[end_offsets - 1][row_indices] - sums
            hashes = prefix_sums + np.where(
                positions > 0, suffix_sums * np.uint64(base_inverse), suffix_sums
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "gap": positions,
                    "hash": hashes.view(np.int64),
                }
            )

    valid_texts = texts.where("text IS NOT NULL").withColumn(
        "text", make_valid_utf8("text")
    )
    return valid_texts.mapInArrow(
        hash_deletion_variants, f"id {dict(texts.dtypes)['id']}, gap int, hash bigint"
    )
