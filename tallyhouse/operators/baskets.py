"""Exact counts of item pairs that co-occur in multiple baskets, robust to very large baskets.

Prefix filtering avoids enumerating every pair in a very large basket. Two items that share `n` baskets must share one
that is not among either item's `n - 1` largest. Each item therefore skips its top `n - 1` large baskets during
candidate generation, and the skipped baskets are only probed for candidate pairs found elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    row_number,
    size,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import materialize

# Baskets with more items than this are subject to prefix filtering and are split into blocks for pair generation.
LARGE_BASKET_THRESHOLD = 100

# Maximum blocks per basket, giving at most this number squared of block pairs. The cap never drops items.
MAX_BLOCKS = 64


def frequent_pairs(
    basket_items: DataFrame, min_support: int, big_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the pairs `item_a < item_b` that co-occur in at least `min_support` baskets.

    `basket_items` must contain distinct (`basket`, `item`) rows and should be cheap to read. The result counts the
    baskets containing both items (`together`) and each item (`baskets_a`, `baskets_b`).
    """
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > big_basket)
    )
    with_sizes = lookup_join(
        basket_items, materialize(large_baskets, "big"), ["basket"], "left"
    )
    large_basket_items = materialize(with_sizes.where("size IS NOT NULL"), "members")
    items = materialize(
        _frequent_items(basket_items, large_basket_items, min_support), "items"
    )
    prefix_items = lookup_join(with_sizes, items, ["item"]).where(
        "NOT array_contains(skipped, basket)"
    )

    # An item with no skipped baskets is not in any large basket, so its pair counts are already complete.
    pair_counts = _count_pairs(
        prefix_items.withColumn("skips", size("skipped") > 0), big_basket
    )
    candidates = materialize(
        pair_counts.where(col("both_skip") | (col("together") >= min_support)), "pairs"
    )
    for side in "ab":
        candidates = lookup_join(
            candidates,
            items.toDF(*[f"{name}_{side}" for name in items.columns]),
            [f"item_{side}"],
        )

    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b"]
    probes = candidates.where("both_skip").selectExpr(
        *pair_cols, "explode(array_union(skipped_a, skipped_b)) AS basket"
    )
    for item_col in ("item_a", "item_b"):
        probes = lookup_join(
            probes,
            large_basket_items.select("basket", col("item").alias(item_col)),
            ["basket", item_col],
            "left_semi",
        )
    return (
        candidates.select(*pair_cols, "together")
        .union(probes.select(*pair_cols, lit(1)))
        .groupBy(*pair_cols)
        .agg(F.sum("together").alias("together"))
        .where(col("together") >= min_support)
    )


def _frequent_items(
    basket_items: DataFrame, large_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Return the items that meet `min_support`, with their basket count (`baskets`) and `skipped` baskets."""
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    skipped = (
        large_basket_items.withColumn("place", row_number().over(largest_first))
        .where(col("place") < min_support)
        .groupBy("item")
        .agg(collect_list("basket").alias("skipped"))
    )
    frequent = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .where(col("baskets") >= min_support)
    )
    return frequent.join(skipped, "item", "left").withColumn(
        "skipped", coalesce("skipped", array())
    )


def _count_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count pairs with a block-partitioned self-join, so no single task generates all pairs of a large basket."""
    num_blocks = least(ceil(coalesce("size", lit(1)) / block_size), lit(MAX_BLOCKS))
    replicated = basket_items.withColumn("blocks", num_blocks).selectExpr(
        "basket",
        "item",
        "skips",
        "pmod(xxhash64(item), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    left = replicated.toDF("basket", "item_a", "skips_a", "block_a", "block_b")
    right = replicated.toDF("basket", "item_b", "skips_b", "block_b", "block_a")
    return (
        left.join(right, ["basket", "block_a", "block_b"])
        .where("item_a < item_b")
        .groupBy(
            "item_a", "item_b", (col("skips_a") & col("skips_b")).alias("both_skip")
        )
        .agg(count("*").alias("together"))
    )
