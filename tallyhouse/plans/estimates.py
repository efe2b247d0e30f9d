"""Low-cost checks and mergeable sketches for tables too large to profile exhaustively."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.numbers import parse_id
from tallyhouse.functions.times import utc_month
from tallyhouse.schemas import MONEY

# Sketches of 2 ** 14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 4000

# Each scan task builds a partial aggregate per group and a single task merges each group's, so cap the task count.
MAX_READING_TASKS = 8192


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog `sketch` of customer ids for each UTC month."""
    return (
        orders.coalesce(MAX_READING_TASKS)
        .groupBy(utc_month("order_ts").alias("month_start"))
        .agg(
            count("*").alias("orders_count"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def monthly_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers. The unpartitioned window has only one row per month."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return sketches.select(
        "month_start",
        "orders_count",
        hll_sketch_estimate("sketch").alias("buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )


def buyers_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct `buyers` over an inclusive range of months without rescanning the orders."""
    sketches_in_range = sketches.where(
        col("month_start").between(first_month, last_month)
    )
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value quantiles per currency. The sketch uses integer cents, so each is an actual order total."""
    cents = (col("total_amount") * 100).cast("bigint")
    estimate = percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_currency = orders.coalesce(MAX_READING_TASKS).groupBy("currency")
    currency_stats = by_currency.agg(
        count("*").alias("orders_count"), estimate.alias("cents")
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("percent"), "cents"))
    amount = (col("cents").cast("decimal(20,0)") / 100).cast(MONEY)
    return currency_stats.select("currency", "orders_count", quantiles).select(
        "currency", "percent", "orders_count", amount.alias("amount")
    )


def find_heavy_hitters(df: DataFrame, column: str, min_percent: float = 1) -> DataFrame:
    """Find each `value` that makes up at least `min_percent` of a column's non-null rows, with its `estimated_rows`.

    A fixed-size sketch yields at most 200 / `min_percent` candidates with no false negatives. A second scan counts
    only those candidates, which avoids shuffling all of the column's distinct values.
    """
    values = df.select(col(column).alias("value")).where("value IS NOT NULL")
    candidates = (
        values.coalesce(MAX_READING_TASKS)
        .freqItems(["value"], min_percent / 200)
        .scalar()
    )
    candidate = when(array_contains(candidates, col("value")), col("value"))
    counts = (
        values.select(candidate.alias("value"))
        .groupBy("value")
        .agg(count("*").alias("estimated_rows"))
    )
    return (
        counts.agg(
            F.sum("estimated_rows").alias("cells"),
            collect_list(struct(*counts.columns)).alias("counts"),
        )
        .select("cells", inline("counts"))
        .where(
            col("value").isNotNull()
            & (col("estimated_rows") * 100 >= col("cells") * min_percent)
        )
        .drop("cells")
    )


def find_missing_parent_ids(
    children: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Find ids in a string column of `children` that are missing from `parents`, each with its `child_rows` count.

    Only the id column is read. Parent ids are packed into bitmaps of 64 consecutive ids, so sequential ids shrink by a
    factor of 64 before the shuffle. Unlike a Bloom filter, this is exact and needs no broadcast.
    """

    def select_ids(df: DataFrame) -> DataFrame:
        return df.select(parse_id(col(column)).alias(column))

    word_index = shiftright(column, 6).alias("word")
    bit_mask = expr(f"shiftleft(1L, int({column} & 63))")
    parent_bitmaps = (
        select_ids(parents).groupBy(word_index).agg(bit_or(bit_mask).alias("sent"))
    )
    child_counts = (
        select_ids(children)
        .groupBy(column)
        .agg(count(column).alias("child_rows"))
        .where("child_rows > 0")
    )
    return (
        child_counts.select("*", word_index)
        .join(parent_bitmaps, "word", "left")
        .where(coalesce("sent", lit(0)).bitwiseAND(bit_mask) == 0)
        .select(column, "child_rows")
    )
