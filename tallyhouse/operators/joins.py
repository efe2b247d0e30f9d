"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tallyhouse.operators.key_words import (
    BIT_MASK_COLUMN,
    bit_mask,
    bitmap_words_to_keys,
    keys_to_bitmap_words,
)
from tallyhouse.operators.sizing import is_broadcastable

# Maximum number of ranges in a `filter_by_key_ranges` predicate.
MAX_KEY_RANGES = 32

# Maximum number of 64-bit bitmap words that `flag_mostly_matching` broadcasts, however many keys are missing.
MAX_SIEVE_WORDS = 2**20

# Materializes a DataFrame to shared storage and returns the stored copy.
RowFilter = Callable[[DataFrame], DataFrame]


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a `dimension` that has at most one row per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. The join strategy depends on the input sizes:

    - A small dimension is broadcast.
    - A small fact table first filters the dimension to its own keys, so a large stored table is never shuffled.
    - Otherwise both sides are shuffled, and the fact rows of a hot key are split across tasks.
    """
    on = list(on)
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), on, how)
    if is_broadcastable(facts):
        pruned_dimension = dimension.join(
            broadcast(distinct_keys(facts, on)), on, "left_semi"
        )
        return facts.join(broadcast(pruned_dimension), on, how)
    return _splittable_join(facts, dimension, on, how)


def _splittable_join(
    facts: DataFrame, dimension: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Build a shuffle join whose skewed partitions AQE can always split, even when rows are identical.

    AQE skips skew handling if either side comes directly from an aggregation on the key, or if a later step relies on
    the join's partitioning. Adding the key's hash to the join key prevents both and still allows predicate pushdown.
    """
    key_schema = facts.select(*on).union(dimension.select(*on)).schema
    key_hash = F.hash(*[col(field.name).cast(field.dataType) for field in key_schema])
    left, right = (side.withColumn("_digest", key_hash) for side in (facts, dimension))
    return left.join(right, [*on, "_digest"], how).drop("_digest")


def filter_by_key_ranges(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Filter `rows` to a few ranges of the integer column `name` that cover all `keys`.

    The predicate is pushed down to the scan, so a table sorted by this column reads little data outside the ranges.
    """
    keys = keys.select(name).where(col(name).isNotNull())
    min_key, max_key = keys.agg(F.min(name), F.max(name)).first()
    if min_key is None:
        return rows.limit(0)
    width_bits = ((max_key - min_key) // (MAX_KEY_RANGES - 1)).bit_length()
    ranges = (
        keys.groupBy(shiftright(name, width_bits))
        .agg(F.min(name), F.max(name))
        .collect()
    )
    return rows.where(
        " OR ".join(
            f"{name} >= {first} AND {name} <= {last}" for _, first, last in ranges
        )
    )


def distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(*key).distinct()


def semi_join(rows: DataFrame, parents: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `parents`. Null keys never match."""
    return lookup_join(rows, distinct_keys(parents, on), on, "left_semi").select(
        *rows.columns
    )


def count_matching(
    rows: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    name: str,
    unique: bool = False,
) -> DataFrame:
    """Return the `semi_join` row count as a single row. If both sides are large, each task shuffles each key once.

    If the keys of `rows` are known to be `unique`, per-key counts are unnecessary and keys are shuffled as bitmaps.
    """
    if is_broadcastable(parents) or is_broadcastable(rows):
        return semi_join(rows, parents, on).agg(count("*").alias(name))
    tagged_keys = _union_tagged_keys(rows, parents, on).where(_is_key_non_null(on))
    if unique:
        match_counts = _aggregate_key_bitmaps(tagged_keys, on).select(
            expr("bit_count(_asked & _known)").alias(name)
        )
    else:
        match_counts = tagged_keys.groupBy(*on).agg(
            when(~every("_asks"), count_if("_asks")).alias(name)
        )
    return match_counts.agg(coalesce(F.sum(name), lit(0)).alias(name))


def _union_tagged_keys(
    rows: DataFrame, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    return rows.select(*on, lit(True).alias("_asks")).union(
        parents.select(*on, lit(False))
    )


def _aggregate_key_bitmaps(tagged_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Build two bitmaps per word index: child keys (`_asked`) and fully non-null parent keys (`_known`)."""
    conditions = {
        "_asked": col("_asks"),
        "_known": ~col("_asks") & _is_key_non_null(on),
    }
    bitmaps = [
        bit_or(when(condition, col(BIT_MASK_COLUMN)).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return keys_to_bitmap_words(tagged_keys, on).groupBy(*on).agg(*bitmaps)


def _is_key_non_null(key: Sequence[str]) -> Column:
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))


def anti_join(rows: DataFrame, parents: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `parents`, including rows with null keys."""
    return lookup_join(rows, distinct_keys(parents, on), on, "left_anti").select(
        *rows.columns
    )


def flag_matching(
    rows: DataFrame, parents: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column `flag` indicating whether each row's key exists in `parents`."""
    joined = lookup_join(
        rows, distinct_keys(parents, on).withColumn(flag, lit(True)), on, "left"
    )
    return joined.withColumn(flag, col(flag).isNotNull())


def flag_mostly_matching(
    rows: DataFrame, parents: DataFrame, on: Sequence[str], flag: str, keep: RowFilter
) -> DataFrame:
    """Variant of `flag_matching` for wide rows that mostly match. Scans them up to three times but shuffles few.

    If both sides are large, only keys are shuffled to find the missing ones, which `keep` materializes. A small set of
    missing keys is broadcast. For a large set, a bitmap of their hashes is broadcast to prefilter the rows to join.
    """
    if is_broadcastable(parents) or is_broadcastable(rows):
        return flag_matching(rows, parents, on, flag)
    is_non_null = _is_key_non_null(on)
    tagged_keys = _union_tagged_keys(rows, parents, on)
    missing_keys = keep(
        bitmap_words_to_keys(
            _aggregate_key_bitmaps(tagged_keys, on),
            expr("_asked & ~_known"),
            tagged_keys.select(*on).schema,
        )
    )

    def add_match_flag(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, missing_keys.withColumn(flag, lit(False)), on, "left")
        return joined.withColumn(flag, coalesce(flag, is_non_null))

    if is_broadcastable(missing_keys):
        return add_match_flag(rows)
    possibly_unmatched, matched = split_by_possible_match(rows, missing_keys)
    return add_match_flag(possibly_unmatched).unionByName(
        matched.withColumn(flag, lit(True))
    )


def split_by_possible_match(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches with a Bloom filter of `keys`, nulls included."""
    key_hash = xxhash64(
        *[col(field.name).cast(field.dataType) for field in keys.schema]
    )
    word_index = pmod(shiftright(key_hash, 6), lit(MAX_SIEVE_WORDS))
    mask = bit_mask(key_hash)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return joined.where(might_match).drop("_word", "_bits"), joined.where(
        ~might_match
    ).drop("_word", "_bits")
