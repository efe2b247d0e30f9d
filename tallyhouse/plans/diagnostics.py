"""Diagnostics for rejected rows: overlapping rule failures, orphaned foreign keys, root causes and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date, when

from tallyhouse.functions.numbers import line_value, coalesce_money_to_zero
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.validation import (
    ValidationResult,
    cast_order_items,
    cast_orders,
    validate_customers,
    validate_orders,
)
from tallyhouse.plans.views import union_quarantine_tables
from tallyhouse.schemas import INGESTED_AT, REASON, Tables
from tallyhouse.sources.folders import materialize

TREND_DAYS = 7

# Maps each order rule to the column that flags its failures independently of the other rules.
ORDER_RULE_FLAGS = {
    "invalid_order_ts": "bad_ts",
    "invalid_status": "bad_status",
    "missing_customer_fk": "bad_customer",
    "invalid_total_amount": "bad_total",
}


def rule_overlap(orders: ValidationResult) -> DataFrame:
    """Count orders per combination of failed rules, along with the first-failure reason they are assigned."""
    flags = {ORDER_RULE_FLAGS[rule.reason]: rule.fails for rule in orders.rules}
    return (
        orders.rows.withColumns(flags)
        .groupBy(*flags, col(REASON).alias("first_reason"))
        .agg(count("*").alias("row_count"))
        .select(*flags, "row_count", "first_reason")
    )


def _validation_status_by_key(
    validated_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Return, per key, whether any row is clean (`is_clean`) and the alphabetically first rejection `reason`."""
    return validated_df.groupBy(key).agg(
        F.max(col(REASON).isNull()).alias("is_clean"),
        F.min(REASON).alias("reason"),
        *extra_aggs,
    )


def _customer_status_and_orders(export: Tables) -> tuple[DataFrame, DataFrame]:
    customers = materialize(
        _validation_status_by_key(
            validate_customers(export["customers"]).rows, "customer_id"
        ),
        "fates",
    )
    return (
        customers,
        validate_orders(export["orders"], customers.where("is_clean")).rows,
    )


def _orphan_cause(key: str, rejection_cause: Column) -> Column:
    """Classify why a child row has no clean parent. Expects a left join to `_validation_status_by_key`."""
    return (
        when(col(key).isNull(), "no_id")
        .when(col("is_clean").isNull(), "absent")
        .otherwise(rejection_cause)
    )


def orphan_keys(export: Tables) -> DataFrame:
    """Find foreign keys with no clean parent, and whether each parent was rejected or is absent from the export."""
    customer_status, orders = _customer_status_and_orders(export)

    def find_unmatched_keys(
        children: DataFrame, parent_status: DataFrame, key: str
    ) -> DataFrame:
        child_counts = children.groupBy(key).agg(count("*").alias("child_rows"))
        return (
            child_counts.join(parent_status, key, "left")
            .where("is_clean IS NOT TRUE")
            .select(
                col(key).alias("parent_id"),
                "child_rows",
                _orphan_cause(key, lit("rejected")).alias("parent_state"),
            )
        )

    items = cast_order_items(export["order_items"])
    orphans_by_entity = {
        "orders": find_unmatched_keys(
            cast_orders(export["orders"]), customer_status, "customer_id"
        ),
        "order_items": find_unmatched_keys(
            items, _validation_status_by_key(orders, "order_id"), "order_id"
        ),
    }
    return union_with_label(orphans_by_entity, "entity")


def root_causes(export: Tables) -> DataFrame:
    """Aggregate otherwise valid lines that have no clean order by the underlying order and customer failure."""
    customer_status, orders = _customer_status_and_orders(export)
    lacks_customer = col(REASON) == "missing_customer_fk"
    customer_cause = F.min(
        when(lacks_customer, _orphan_cause("customer_id", col("reason")))
    ).alias("customer_cause")
    orders = materialize(orders.select("order_id", "customer_id", REASON), "verdicts")
    order_outcomes = _validation_status_by_key(
        lookup_join(orders, customer_status, ["customer_id"], "left"),
        "order_id",
        customer_cause,
    )

    is_valid = col("quantity_positive") & col("price_positive")
    valid_line_totals = (
        cast_order_items(export["order_items"])
        .groupBy("order_id")
        .agg(
            count_if(is_valid).alias("lines"),
            F.sum(when(is_valid, line_value())).alias("value"),
        )
        .where("lines > 0")
    )
    return (
        valid_line_totals.join(order_outcomes, "order_id", "left")
        .where("is_clean IS NOT TRUE")
        .groupBy(
            _orphan_cause("order_id", col("reason")).alias("order_cause"),
            when(col("reason") == "missing_customer_fk", col("customer_cause")).alias(
                "customer_cause"
            ),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            coalesce_money_to_zero(F.sum("value")).alias("line_value"),
        )
    )


def quarantine_trend(tables: Tables) -> DataFrame:
    """Count rejections per reason and UTC day, with prior-week and running totals windowed over the daily counts."""
    daily_counts = (
        union_quarantine_tables(tables)
        .groupBy("entity", REASON, utc_date(INGESTED_AT).alias("ingest_date"))
        .agg(count("*").alias("rejected_rows"))
    )
    window = Window.partitionBy("entity", REASON).orderBy(unix_date("ingest_date"))
    rejected_sum = F.sum("rejected_rows")
    return daily_counts.withColumns(
        {
            "prior_week_rows": coalesce(
                rejected_sum.over(window.rangeBetween(-TREND_DAYS, -1)), lit(0)
            ),
            "rows_to_date": rejected_sum.over(window),
        }
    )
