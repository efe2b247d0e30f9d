"""Impute a SKU's category from similar SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    floor,
    inline,
    inline_outer,
    lit,
    log,
    regexp_extract,
    row_number,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.text import empty_to_null, strip_lower, strip_upper
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.folders import materialize

# Peer groups from most to least specific, as (grouping columns, minimum votes for the predicted category).
PEER_GROUP_LEVELS = (
    (("brand", "price_band"), 3),
    (("brand",), 1),
    (("price_band",), 1),
    ((), 1),
)


def sku_profiles(items: DataFrame) -> DataFrame:
    """Return each normalised SKU's most frequent category, brand prefix and price band (floor of mean log price)."""
    log_price = log(when(col("unit_price") > 0, col("unit_price")))
    raw_sku_stats = items.groupBy("sku", "category").agg(
        count("*").alias("lines"),
        F.sum(log_price).alias("log_prices"),
        count(log_price).alias("priced"),
    )
    sku = strip_upper("sku").alias("sku")
    category = empty_to_null(strip_lower("category")).alias("category")
    return (
        raw_sku_stats.groupBy(sku, category)
        .agg(*[F.sum(name).alias(name) for name in ("lines", "log_prices", "priced")])
        .groupBy("sku")
        .agg(
            expr(
                "min_by(category, struct(-lines, category)) FILTER (WHERE category IS NOT NULL) AS known_category"
            ),
            floor(try_divide(F.sum("log_prices"), F.sum("priced"))).alias("price_band"),
        )
        .withColumn("brand", regexp_extract("sku", r"\A\p{L}*", 0))
    )


def impute_sku_categories(items: DataFrame) -> DataFrame:
    """Return each SKU's known category and the plurality vote of its most specific peer group with enough votes.

    A SKU's own vote is excluded, so comparing the two columns gives a leave-one-out evaluation. This removes at most
    one vote from one category, so only the top two categories in each peer group can be predicted.
    """
    peer_groups = [
        struct(
            lit(level).alias("distance"),
            concat_ws("/", *[col(name).cast("string") for name in group_cols]).alias(
                "circle"
            ),
            lit(min_votes).alias("votes_needed"),
        )
        for level, (group_cols, min_votes) in enumerate(PEER_GROUP_LEVELS)
    ]
    members = materialize(sku_profiles(items), "skus").select(
        "sku", "known_category", inline(array(*peer_groups))
    )

    group_keys = ["distance", "circle"]
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("votes"), "category")
    top_categories = (
        members.where("known_category IS NOT NULL")
        .groupBy(*group_keys, col("known_category").alias("category"))
        .agg(count("*").alias("votes"))
        .withColumn("place", row_number().over(rank_window))
        .where("place <= 2")
        .groupBy(*group_keys)
        .agg(collect_list(struct("category", "votes")).alias("leaders"))
    )
    candidates = (
        lookup_join(members, top_categories, group_keys, "left")
        .select(
            "sku", "known_category", "distance", "votes_needed", inline_outer("leaders")
        )
        .withColumn("votes", expr("votes - int(category <=> known_category)"))
    )
    prediction = expr(
        "min_by(category, struct(distance, -votes, category)) FILTER (WHERE votes >= votes_needed)"
    )
    return candidates.groupBy("sku", "known_category").agg(
        prediction.alias("predicted_category")
    )
