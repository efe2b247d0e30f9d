"""Sales analytics, anomaly detection and approximate aggregates over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import accounts, anomalies, diagnostics, estimates, sales
from tallyhouse.queries.scratch import create_empty_store
from tallyhouse.sources.tables import read_table, read_tables, read_stored_tables


def customer_spend_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers who have orders by lifetime spend, with the cumulative spend at each rank."""
    return sales.customer_spend_ranks(
        *read_tables(spark, data_dir, "stored_customers", "stored_orders")
    )


def sku_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by revenue and by units sold."""
    return sales.sku_ranks(read_table(spark, data_dir, "stored_order_items"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gross and net revenue by currency, month and country, with subtotals."""
    return sales.revenue_rollup(
        *read_tables(spark, data_dir, "stored_customers", "stored_orders")
    )


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each sign-up month cohort."""
    return sales.signup_cohorts(
        *read_tables(spark, data_dir, "stored_customers", "stored_orders")
    )


def top_skus_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three SKUs by revenue per customer country and category."""
    tables = read_tables(
        spark, data_dir, "stored_customers", "stored_orders", "stored_order_items"
    )
    return sales.top_skus_by_country(*tables)


def sku_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU pairs that co-occur in at least three orders, with their lift."""
    return sales.sku_pairs(read_table(spark, data_dir, "stored_order_items"))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily rejection counts per reason with the preceding week and all history to date."""
    return diagnostics.quarantine_trend(read_stored_tables(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that cause discrepancies between order revenue and SKU revenue."""
    return anomalies.reconcile_order_totals(
        *read_tables(spark, data_dir, "stored_orders", "stored_order_items")
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed within a minute of another order with the same customer, total and currency."""
    return anomalies.double_submitted_orders(
        read_table(spark, data_dir, "stored_orders")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items whose price is at least five times, or at most one fifth of, their SKU's median."""
    return anomalies.price_outliers(read_table(spark, data_dir, "stored_order_items"))


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored emails that differ by a single typo, which exact deduplication misses."""
    return accounts.near_duplicate_emails(
        read_table(spark, data_dir, "stored_customers")
    )


def shared_email_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored customer with a shared email, ranked by sign-up date."""
    return accounts.rank_customers_by_shared_email(
        read_table(spark, data_dir, "stored_customers")
    )


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a mergeable sketch of each month's buyers, then estimate monthly and cumulative distinct buyers."""
    sketches = estimates.monthly_buyer_sketches(
        read_table(spark, data_dir, "stored_orders")
    )
    return estimates.monthly_buyers(
        create_empty_store(spark).save("monthly_buyers", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per currency."""
    return estimates.order_value_quantiles(read_table(spark, data_dir, "stored_orders"))
