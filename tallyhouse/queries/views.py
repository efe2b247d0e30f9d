"""Views, reports and ad-hoc SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_date
from tallyhouse.jobs import publish
from tallyhouse.plans import questions, reports, views
from tallyhouse.plans.adhoc import get_relation, run_sql
from tallyhouse.plans.integrity import audit_tables, offending_keys
from tallyhouse.queries.scratch import create_empty_store
from tallyhouse.sources.folders import scratch_path
from tallyhouse.sources.tables import read_stored_tables

# The column summed as a control total for each published dataset.
DASHBOARD_MEASURES = {
    "totals": "total_revenue",
    "funnel": "rows_in",
    "quarantine": "rejected_rows",
    "daily": "total_revenue",
    "customers": "lifetime_spend",
    "skus": "revenue",
}


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per UTC day, oldest first."""
    return get_relation(read_stored_tables(spark, data_dir), "v_daily_metrics")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime spend, including ties, sorted by rank."""
    return get_relation(read_stored_tables(spark, data_dir), "v_top_customers")


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (sku, category) pairs sorted by revenue, with their rank by units sold across all pairs."""
    return get_relation(read_stored_tables(spark, data_dir), "v_top_skus")


def dq_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by multiple stored customers."""
    return get_relation(read_stored_tables(spark, data_dir), "v_dq_duplicate_emails")


def dq_orders_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with no matching stored customer."""
    return get_relation(
        read_stored_tables(spark, data_dir), "v_dq_orders_missing_customer"
    )


def dq_invalid_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored order items with a non-positive quantity or unit price."""
    return get_relation(read_stored_tables(spark, data_dir), "v_dq_invalid_order_items")


def dq_invalid_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders whose status does not exactly match one of the four allowed values."""
    return get_relation(
        read_stored_tables(spark, data_dir), "v_dq_invalid_order_status"
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's rejected rows by reason, most frequent first, with first-seen and last-seen timestamps."""
    return get_relation(read_stored_tables(spark, data_dir), "v_quarantine_summary")


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each constraint declared on the stored tables."""
    return audit_tables(read_stored_tables(spark, data_dir))


def warehouse_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of stored rows that violate each constraint, for resolving `warehouse_audit` findings."""
    return offending_keys(read_stored_tables(spark, data_dir))


def warehouse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the clean and quarantined row counts and total revenue."""
    return views.warehouse_totals(read_stored_tables(spark, data_dir))


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, loaded and quarantined rows per entity across all loads to date."""
    return views.row_funnel(read_stored_tables(spark, data_dir))


def recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics for the seven latest dates with orders, newest first."""
    return views.recent_days(read_stored_tables(spark, data_dir)["orders"])


def headline_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns for the top five customers shown in the report and dashboard."""
    return reports.headline_customers(read_stored_tables(spark, data_dir))


def headline_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns for the top five (sku, category) pairs shown in the report and dashboard."""
    return reports.headline_skus(read_stored_tables(spark, data_dir))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown run report and return its lines."""
    return publish.write_report(
        read_stored_tables(spark, data_dir), scratch_path(spark, "report")
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard datasets, read them back, and return each one's row count and control total."""
    published = publish.refresh_dashboard(
        read_stored_tables(spark, data_dir), create_empty_store(spark)
    )
    return views.table_sizes(published, DASHBOARD_MEASURES).toDF(
        "dataset", "row_count", "measure"
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, text: str = questions.QUARANTINE_BACKLOG
) -> DataFrame:
    """Run read-only SQL against the tables and views. The default query reports the unresolved quarantine backlog.

    The `:today` parameter is bound to the UTC date of the latest order.
    """
    tables = read_stored_tables(spark, data_dir)
    parameters = {}
    if ":today" in text:
        parameters["today"] = (
            tables["orders"].agg(utc_date(F.max("order_ts"))).first()[0]
        )
    return run_sql(spark, tables, text, parameters)


def sql_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by spend."""
    return adhoc_sql(spark, data_dir, questions.TOP_SPENDERS)


def sql_cancelled_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cancelled orders among those placed last month."""
    return adhoc_sql(spark, data_dir, questions.CANCELLED_LAST_MONTH)


def sql_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """What data-quality problems does the warehouse have?"""
    return adhoc_sql(spark, data_dir, questions.QUALITY_ISSUES)


def sql_revenue_this_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for the current week."""
    return adhoc_sql(spark, data_dir, questions.REVENUE_THIS_WEEK)


def sql_best_selling_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top SKU by units sold."""
    return adhoc_sql(spark, data_dir, questions.BEST_SELLING_SKU)
