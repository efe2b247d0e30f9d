"""Duplicate account detection and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tallyhouse.functions.text import is_email, strip_lower
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.typos import find_one_edit_pairs
from tallyhouse.operators.windows import (
    SlicedWindow,
    expand_range,
    first_row,
    running_sum,
)
from tallyhouse.plans.validation import (
    DEFAULT_OPTIONS,
    ValidationOptions,
    prevalidate_customers,
)
from tallyhouse.sources.folders import materialize


def duplicate_account_map(
    raw_customers: DataFrame, options: ValidationOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Map each row rejected as `duplicate_email` to the retained account, with its sign-up order for that email.

    Rows with the same date and ID produce the same output, so they are aggregated, ranked once and then expanded.
    """
    signup_counts = (
        prevalidate_customers(raw_customers, options)
        .clean()
        .groupBy("email", "signup_date", "customer_id")
        .agg(count("*").alias("copies"))
        .withColumn("lacks_id", col("customer_id").isNull())
    )
    signup_window = SlicedWindow.over(
        signup_counts, ["email"], ["signup_date", "lacks_id", "customer_id"]
    )
    ranked = signup_window.compute(
        last_place=running_sum("copies"), kept=first_row("customer_id", "signup_date")
    ).rows
    first_duplicate_rank = greatest(col("last_place") - col("copies") + 1, lit(2))
    return expand_range(
        ranked, first_duplicate_rank, col("last_place"), "signup_order"
    ).selectExpr(
        "email",
        "signup_order",
        "customer_id AS dropped_customer_id",
        "signup_date AS dropped_signup_date",
        "kept.customer_id AS kept_customer_id",
        "kept.signup_date AS kept_signup_date",
    )


def rank_customers_by_shared_email(customers: DataFrame) -> DataFrame:
    """Number the customers who share an email in sign-up order. Scales to any number of customers per email."""
    shared_emails = (
        customers.groupBy("email")
        .agg(count("*").alias("duplicate_count"))
        .where("duplicate_count > 1")
    )
    duplicates = lookup_join(
        customers.select("email", "customer_id", "signup_date"),
        shared_emails,
        ["email"],
    )
    signup_window = SlicedWindow.over(
        duplicates, ["email"], ["signup_date", "customer_id"]
    )
    return signup_window.compute(holder_no=running_sum(lit(1))).rows


def near_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return the pairs of emails at edit distance one, with the smallest customer ID for each email."""
    emails = customers.groupBy(strip_lower("email").alias("email")).agg(
        F.min("customer_id").alias("customer_id")
    )
    return find_one_edit_pairs(emails, "email", "customer_id")


def link_accounts(*email_sources: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected through shared emails.

    Each DataFrame must have `customer_id` and `email`. Accounts are linked only to the smallest customer ID for each
    email, so the edge count stays linear rather than quadratic, even for a placeholder shared by millions.
    """
    email = strip_lower("email")
    customer_emails = union_all(
        df.select("customer_id", when(is_email(email), email).alias("email"))
        for df in email_sources
    )
    customer_emails = materialize(
        customer_emails.where("customer_id IS NOT NULL").distinct(), "emails"
    )

    valid_emails = customer_emails.where("email IS NOT NULL")
    email_stats = valid_emails.groupBy("email").agg(
        F.min("customer_id").alias("first_user"), count("*").alias("users")
    )
    edges = lookup_join(valid_emails, email_stats.where("users > 1"), ["email"])
    components = connected_components(edges, "customer_id", "first_user").toDF(
        "customer_id", "group_id"
    )

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    linked = lookup_join(components, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("customer_id", col("group_id"))
    )
    all_accounts = (
        customer_emails.select("customer_id")
        .distinct()
        .join(linked, "customer_id", "left")
    )
    return all_accounts.selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
