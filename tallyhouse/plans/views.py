"""The eight warehouse views and related summary totals.

Revenue is gross order value: all statuses are included, and currencies are summed without conversion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.numbers import (
    line_value,
    money_mean,
    money_sum,
    coalesce_money_to_zero,
)
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranks import top_n_with_ties
from tallyhouse.schemas import (
    ENTITIES,
    INGESTED_AT,
    ORDER_STATUSES,
    REASON,
    WAREHOUSE_SCHEMAS,
    Tables,
)

TOP_N = 10
RECENT_DAYS = 7


def daily_figures(orders: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and average order value for each UTC date with orders. The result is unsorted."""
    return orders.groupBy(utc_date("order_ts").alias("order_date")).agg(
        count("*").alias("orders_count"),
        money_sum("total_amount").alias("total_revenue"),
        money_mean(F.sum("total_amount"), count("total_amount")).alias(
            "average_order_value"
        ),
    )


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Return `daily_figures` sorted by date, with `order_date` also exposed as `date` for dashboards."""
    return (
        daily_figures(orders)
        .selectExpr(
            "order_date",
            "order_date AS date",
            "orders_count",
            "total_revenue",
            "average_order_value",
        )
        .orderBy("order_date")
    )


def recent_days(orders: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return daily metrics for the latest dates with orders, newest first. The dates need not be consecutive."""
    return daily_metrics(orders).orderBy(desc("order_date")).limit(days)


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers who have orders, with `lifetime_spend` and `order_count` aggregated before the join."""
    spend = orders.groupBy("customer_id").agg(
        money_sum("total_amount").alias("lifetime_spend"),
        count("*").alias("order_count"),
    )
    return customers.join(spend, "customer_id")


def top_customers(
    customers: DataFrame, orders: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the top customers by lifetime spend. Ties are included, so the result may exceed `top_n` rows."""
    spend = customer_spend(
        customers.select("customer_id", "full_name", "email", "country_code"), orders
    )
    return top_n_with_ties(spend, "lifetime_spend", top_n, "spend_rank").orderBy(
        "spend_rank", "customer_id"
    )


def sku_measures() -> list[Column]:
    return [
        money_sum(line_value()).alias("revenue"),
        F.sum("quantity").alias("units_sold"),
    ]


def top_skus(items: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The first (sku, category) pairs by revenue, each with its rank by units among all pairs.

    One pass finds the leaders. A second counts the pairs that outsell each leader, and the distinct orders of the
    leaders alone, so neither all pairs are ranked nor all order ids shuffled.
    """
    sort_order = [desc("revenue"), "sku", asc_nulls_last("category")]
    top_pairs = (
        items.groupBy("sku", "category")
        .agg(*sku_measures())
        .orderBy(*sort_order)
        .limit(top_n)
    )
    pair_key = struct("sku", "category")
    top_pairs_array = top_pairs.agg(
        collect_list(struct(pair_key.alias("pair"), "revenue", "units_sold"))
    ).scalar()

    top_pair_order_id = when(
        array_contains(top_pairs_array["pair"], pair_key), col("order_id")
    )
    pair_totals = (
        items.select(
            "sku", "category", "quantity", top_pair_order_id.alias("leader_order")
        )
        .groupBy("sku", "category")
        .agg(
            F.sum("quantity").alias("units"),
            count_distinct("leader_order").alias("orders"),
        )
    )
    ranked_pairs = (
        pair_totals.select(
            pair_key.alias("rival"), "units", "orders", inline(top_pairs_array)
        )
        .groupBy("pair", "revenue", "units_sold")
        .agg(
            F.max(when(col("rival") == col("pair"), col("orders"))).alias(
                "order_count"
            ),
            (count_if(col("units") > col("units_sold")) + 1).alias("units_rank"),
        )
    )
    revenue_rank = array_position(
        sort_array(top_pairs_array["revenue"], asc=False), col("revenue")
    )
    return (
        ranked_pairs.withColumn("revenue_rank", revenue_rank)
        .select(
            "pair.*",
            "revenue",
            "units_sold",
            "order_count",
            "revenue_rank",
            "units_rank",
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return emails shared by multiple customers, with the customer IDs sorted by sign-up date.

    All IDs for an email are collected into one row. `accounts.rank_customers_by_shared_email` returns one row per
    customer instead, so it scales to any number of duplicates.
    """
    shared_emails = (
        customers.groupBy("email").count().where("count > 1").select("email")
    )
    matched_customers = lookup_join(customers, shared_emails, ["email"], "left_semi")
    return matched_customers.groupBy("email").agg(
        count("*").alias("duplicate_count"),
        sort_array(collect_list(struct("signup_date", "customer_id")))[
            "customer_id"
        ].alias("customer_ids"),
        F.min("signup_date").alias("earliest_signup"),
        F.max("signup_date").alias("latest_signup"),
    )


def orders_missing_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    orphan_orders = lookup_join(
        orders, customers.select("customer_id"), ["customer_id"], "left_anti"
    )
    return orphan_orders.select(*orders.drop("currency").columns)


def invalid_order_items(items: DataFrame) -> DataFrame:
    return items.where("quantity <= 0 OR unit_price <= 0")


def invalid_order_status(orders: DataFrame) -> DataFrame:
    return orders.where(~col("status").isin(*ORDER_STATUSES))


def union_quarantine_tables(tables: Tables) -> DataFrame:
    """Return the `entity`, quarantine reason and ingestion time of every quarantined row."""
    return union_with_label(
        {
            e.name: tables[e.quarantine_table].select(REASON, INGESTED_AT)
            for e in ENTITIES
        },
        "entity",
    )


def quarantine_summary(tables: Tables) -> DataFrame:
    """Count rejected rows per entity and reason, with first-seen and last-seen timestamps."""
    return (
        union_quarantine_tables(tables)
        .groupBy("entity", REASON)
        .agg(
            count("*").alias("rejected_rows"),
            F.min(INGESTED_AT).alias("first_seen"),
            F.max(INGESTED_AT).alias("last_seen"),
        )
        .orderBy("entity", desc("rejected_rows"), REASON)
    )


def table_sizes(
    tables: Tables, amount_exprs: dict[str, str] | None = None
) -> DataFrame:
    """Return `row_count` per `table_name`, and sum the table's SQL expression in `amount_exprs`, if any, as `amount`."""
    row_count = count("*").alias("row_count")
    sums = {
        name: [coalesce_money_to_zero(F.sum(F.expr(expr))).alias("amount")]
        for name, expr in (amount_exprs or {}).items()
    }
    return union_with_label(
        {
            name: df.select(row_count, *sums.get(name, []))
            for name, df in tables.items()
        },
        "table_name",
    )


def warehouse_totals(tables: Tables) -> DataFrame:
    """Return a single row with the row count of each of the six tables and total revenue."""
    labels = [
        "clean_customers",
        "clean_orders",
        "clean_items",
        "q_customers",
        "q_orders",
        "q_items",
    ]
    return table_sizes(tables, {"orders": "total_amount"}).selectExpr(
        *[
            f"max(IF(table_name = '{name}', row_count, 0)) AS {label}"
            for name, label in zip(WAREHOUSE_SCHEMAS, labels)
        ],
        "max(amount) AS total_revenue",
    )


def row_funnel(tables: Tables) -> DataFrame:
    """Count input, loaded and quarantined rows per entity."""
    is_quarantine = col("table_name").startswith("quarantine_")
    return (
        table_sizes(tables)
        .groupBy(regexp_replace("table_name", "^quarantine_", "").alias("entity"))
        .agg(
            F.sum("row_count").alias("rows_in"),
            F.sum(when(~is_quarantine, col("row_count"))).alias("loaded_clean"),
            F.sum(when(is_quarantine, col("row_count"))).alias("quarantined"),
        )
    )


VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    "v_daily_metrics": lambda tables: daily_metrics(tables["orders"]),
    "v_top_customers": lambda tables: top_customers(
        tables["customers"], tables["orders"]
    ),
    "v_top_skus": lambda tables: top_skus(tables["order_items"]),
    "v_dq_duplicate_emails": lambda tables: duplicate_emails(tables["customers"]),
    "v_dq_orders_missing_customer": lambda tables: orders_missing_customer(
        tables["customers"], tables["orders"]
    ),
    "v_dq_invalid_order_items": lambda tables: invalid_order_items(
        tables["order_items"]
    ),
    "v_dq_invalid_order_status": lambda tables: invalid_order_status(tables["orders"]),
    "v_quarantine_summary": quarantine_summary,
}
