"""Sales analyses not covered by the standard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping,
    trunc,
    when,
)

from tallyhouse.functions.numbers import money_sum, coalesce_money_to_zero
from tallyhouse.functions.times import utc_month
from tallyhouse.operators.baskets import frequent_pairs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranks import with_ranks
from tallyhouse.plans.views import customer_spend, sku_measures
from tallyhouse.schemas import LOST_STATUSES, MONEY_TOTAL
from tallyhouse.sources.folders import materialize


def customer_spend_ranks(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank customers with orders by lifetime spend, adding the cumulative spend through each rank, ties included."""
    ranked = with_ranks(
        customer_spend(customers.select("customer_id"), orders),
        standing="lifetime_spend",
    )
    return ranked.select(
        "customer_id",
        "lifetime_spend",
        "order_count",
        col("standing.rank").alias("spend_rank"),
        col("standing.cumulative").cast(MONEY_TOTAL).alias("cumulative_spend"),
    )


def sku_ranks(items: DataFrame) -> DataFrame:
    """Every (sku, category) pair, ranked once by revenue and once by units sold."""
    sku_sales = items.groupBy("sku", "category").agg(
        *sku_measures(), count_distinct("order_id").alias("order_count")
    )
    ranked = with_ranks(sku_sales, by_revenue="revenue", by_units="units_sold")
    return ranked.selectExpr(
        *sku_sales.columns,
        "by_revenue.rank AS revenue_rank",
        "by_units.rank AS units_rank",
    )


def revenue_rollup(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Roll up gross and net revenue by currency, month and country. Subtotals never mix currencies.

    Orders are pre-aggregated per customer and month so that high-volume customers do not skew the join.
    """
    net_amount = when(~col("status").isin(*LOST_STATUSES), col("total_amount"))
    monthly_totals = orders.groupBy(
        "customer_id", "currency", utc_month("order_ts").alias("month_start")
    ).agg(
        count("*").alias("orders"),
        F.sum("total_amount").alias("gross"),
        F.sum(net_amount).alias("net"),
    )
    keys = ["currency", "month_start", "country_code"]
    level = when(grouping("month_start") == 1, "currency").when(
        grouping("country_code") == 1, "month"
    )
    rollup = (
        monthly_totals.join(
            customers.select("customer_id", "country_code"), "customer_id", "left"
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.otherwise("country").alias("level"),
            F.sum("orders").alias("orders_count"),
            count_distinct("customer_id").alias("buyers"),
            money_sum("gross").alias("gross_revenue"),
            coalesce_money_to_zero(F.sum("net")).alias("net_revenue"),
        )
    )
    return rollup.select(
        "level", *keys, "orders_count", "buyers", "gross_revenue", "net_revenue"
    )


def signup_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly buyers, revenue and retention per sign-up month cohort, including months before sign-up."""
    customer_cohorts = customers.select(
        "customer_id", trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    monthly_totals = orders.groupBy(
        "customer_id", utc_month("order_ts").alias("month")
    ).agg(count("*").alias("orders"), F.sum("total_amount").alias("spend"))
    months_since = expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    return (
        monthly_totals.join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("buyers"),
            F.sum("orders").alias("orders_count"),
            money_sum("spend").alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "orders_count",
            "revenue",
        )
        .withColumn("retention", col("buyers") / col("cohort_size"))
    )


def top_skus_by_country(
    customers: DataFrame, orders: DataFrame, items: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` SKUs by revenue for each customer country and category, including ties.

    Spark also applies the rank limit before the final shuffle, so even a skewed country shuffles few rows per task.
    """
    countries = customers.select("customer_id", "country_code")
    orders_with_country = lookup_join(
        orders.select("order_id", "customer_id"), countries, ["customer_id"]
    )
    sales = (
        lookup_join(items, orders_with_country, ["order_id"])
        .groupBy("country_code", "category", "sku")
        .agg(*sku_measures(), count_distinct("customer_id").alias("buyers"))
    )
    rank = F.rank().over(
        Window.partitionBy("country_code", "category").orderBy(desc("revenue"))
    )
    top_skus = sales.withColumn("revenue_rank", rank).where(
        col("revenue_rank") <= top_n
    )
    return top_skus.withColumn("revenue_rank", col("revenue_rank").cast("bigint"))


def sku_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find SKU pairs bought together in at least `min_orders` orders. `lift` is observed / expected co-occurrence."""
    basket_items = materialize(
        items.selectExpr("order_id AS basket", "sku AS item").distinct(), "baskets"
    )
    order_count = basket_items.agg(count_distinct("basket")).scalar()
    pairs = frequent_pairs(basket_items, min_orders).select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b"
    )
    pairs = pairs.toDF("sku_a", "sku_b", "orders_both", "orders_a", "orders_b")
    support_product = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("orders_both").cast("double") * order_count / support_product
    )
