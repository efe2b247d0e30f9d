"""Cascading validation: customers, then orders against clean customers, then order lines against clean orders.

Each entity becomes one DataFrame that holds the raw strings, the typed values and the first failed rule. The clean and
quarantined rows are both derived from that DataFrame, so every input row ends up in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from tallyhouse.functions.numbers import (
    parse_id,
    parse_number,
    to_price,
    to_quantity,
    to_total,
)
from tallyhouse.functions.text import (
    empty_to_null,
    is_email,
    parse_flag,
    strip_lower,
    strip_upper,
)
from tallyhouse.functions.time_formats import (
    parse_date_with_formats,
    parse_instant_with_formats,
)
from tallyhouse.operators.dedup import first_per_key, flag_first_sparse_duplicates
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import RowFilter, flag_matching, flag_mostly_matching
from tallyhouse.operators.quarantine import (
    ValidationRule,
    first_failure_reason,
    add_ingested_at,
)
from tallyhouse.schemas import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    REASON,
    SOURCE_FILE,
    Entity,
    Tables,
)
from tallyhouse.sources.folders import materialize

# The struct column that preserves a record's six raw input fields.
RAW = "raw"


@dataclass(frozen=True)
class ValidationOptions:
    """Settings that control what validation accepts."""

    allow_null_country_code: bool = True
    default_currency: str = "ZAR"
    # Fallback date and time formats, tried in order when the standard formats fail; see `functions.time_formats`.
    time_formats: Sequence[str] = ()


DEFAULT_OPTIONS = ValidationOptions()


@dataclass(frozen=True)
class ValidationResult:
    """An entity's typed rows and the ordered validation rules that apply to them."""

    entity: Entity
    typed: DataFrame
    rules: Sequence[ValidationRule]
    # Optional cheaper plan for the clean rows that avoids evaluating every rule on every row.
    survivors: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """Every row with its first failed rule, which is null for clean rows."""
        # The generator blocks predicate pushdown. Without it, a filter on the reason would parse every field again.
        return self.typed.withColumn(
            REASON, explode(array(first_failure_reason(self.rules)))
        )

    @property
    def reasons(self) -> list[str]:
        return [rule.reason for rule in self.rules]

    @property
    def source(self) -> Column:
        """The source file column if present, otherwise the name of the entity's export file."""
        return (
            col(SOURCE_FILE)
            if SOURCE_FILE in self.typed.columns
            else lit(self.entity.export_file)
        )

    def also(self, *rules: ValidationRule) -> ValidationResult:
        """Return a new result for the same rows with `rules` appended to the existing rules."""
        return ValidationResult(self.entity, self.typed, [*self.rules, *rules])

    def clean(self, *extra_cols: str) -> DataFrame:
        clean_df = (
            self.rows.where(col(REASON).isNull())
            if self.survivors is None
            else self.survivors
        )
        return clean_df.select(*self.entity.columns, *extra_cols)

    def rejected(self, *extra_cols: Column | str) -> DataFrame:
        """Return the raw values of the rejected rows with their rejection reason."""
        return self.rows.where(col(REASON).isNotNull()).select(
            f"{RAW}.*", REASON, *extra_cols
        )

    def quarantined(self, ingested_at: datetime | None = None) -> DataFrame:
        """Return the rejected rows in the quarantine table's schema."""
        return add_ingested_at(
            self.rejected(self.source.alias(SOURCE_FILE)), ingested_at
        )


def cast_customers(
    raw_df: DataFrame, options: ValidationOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Cast customer columns without rejecting rows. Unparseable values become null; other columns pass through."""
    return _apply_conversions(
        raw_df, CUSTOMERS, _customer_conversions(tuple(options.time_formats))
    )


def cast_orders(
    raw_df: DataFrame, options: ValidationOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Cast orders as in `cast_customers`. The total's sign is checked before rounding, which would hide -0.001."""
    return _apply_conversions(
        raw_df,
        ORDERS,
        _order_conversions(options.default_currency, tuple(options.time_formats)),
    )


def cast_order_items(raw_df: DataFrame) -> DataFrame:
    """Cast order lines as in `cast_customers`. Signs are checked before truncating quantities and rounding prices."""
    return _apply_conversions(raw_df, ORDER_ITEMS, _item_conversions())


def _apply_conversions(
    raw_df: DataFrame, entity: Entity, conversions: dict[str, Column]
) -> DataFrame:
    """Apply `conversions`, skipping columns that are already typed, such as the ids in change messages."""
    typed_cols = {name for name, data_type in raw_df.dtypes if data_type != "string"}
    required_conversions = {
        name: conversion
        for name, conversion in conversions.items()
        if name not in typed_cols
    }
    return raw_df.withColumns({RAW: struct(*entity.columns), **required_conversions})


# Building these expressions takes hundreds of calls into the JVM, so they are cached.
@cache
def _parse_id_column(column: str) -> Column:
    return parse_id(col(column))


@cache
def _customer_conversions(time_formats: tuple[str, ...]) -> dict[str, Column]:
    return {
        "customer_id": _parse_id_column("customer_id"),
        "email": strip_lower("email"),
        "signup_date": parse_date_with_formats(col("signup_date"), time_formats),
        "country_code": empty_to_null(strip_upper("country_code")),
        "is_active": parse_flag("is_active"),
    }


@cache
def _order_conversions(
    default_currency: str, time_formats: tuple[str, ...]
) -> dict[str, Column]:
    total = parse_number(col("total_amount"))
    return {
        "order_id": _parse_id_column("order_id"),
        "customer_id": _parse_id_column("customer_id"),
        "order_ts": parse_instant_with_formats(col("order_ts"), time_formats),
        "status": strip_lower("status"),
        "total_amount": to_total(total),
        "total_not_negative": total >= 0,
        "currency": coalesce(strip_upper("currency"), lit(default_currency)),
    }


@cache
def _item_conversions() -> dict[str, Column]:
    quantity = parse_number(col("quantity"))
    price = parse_number(col("unit_price"))
    return {
        "order_id": _parse_id_column("order_id"),
        "line_no": _parse_id_column("line_no").try_cast("int"),
        "quantity": to_quantity(quantity),
        "quantity_positive": quantity > 0,
        "unit_price": to_price(price),
        "price_positive": price > 0,
    }


def prevalidate_customers(
    raw_df: DataFrame, options: ValidationOptions = DEFAULT_OPTIONS
) -> ValidationResult:
    """Apply the row-level customer rules, without deduplicating."""
    rules = [
        ValidationRule("invalid_email_format", is_email("email")),
        ValidationRule("invalid_signup_date", col("signup_date").isNotNull()),
    ]
    if not options.allow_null_country_code:
        rules.append(
            ValidationRule("missing_country_code", col("country_code").isNotNull())
        )
    return ValidationResult(CUSTOMERS, cast_customers(raw_df, options), rules)


def validate_customers(
    raw_df: DataFrame,
    options: ValidationOptions = DEFAULT_OPTIONS,
    scope_cols: Sequence[str] = (),
) -> ValidationResult:
    """Apply the row-level rules, then deduplicate the passing customers by email, keeping the earliest sign-up.

    Rows that differ in `scope_cols` belong to different runs and are deduplicated separately.
    """
    prevalidated = prevalidate_customers(raw_df, options)
    is_valid = first_failure_reason(prevalidated.rules).isNull()
    # Break remaining ties on the raw values and source file so the result does not depend on input order.
    sort_cols = [
        "signup_date",
        "customer_id",
        *[f"{RAW}.{name}" for name in CUSTOMERS.columns],
        prevalidated.source,
    ]
    dedup_keys = [*scope_cols, "email"]
    order_by = [*map(asc_nulls_last, sort_cols)]
    flagged_df = flag_first_sparse_duplicates(
        prevalidated.typed, dedup_keys, order_by, "holds_email", among=is_valid
    )
    deduped_df = first_per_key(
        prevalidated.rows.where(col(REASON).isNull()), dedup_keys, order_by
    )
    return ValidationResult(
        CUSTOMERS,
        flagged_df,
        [*prevalidated.rules, ValidationRule("duplicate_email", col("holds_email"))],
        deduped_df,
    )


def validate_orders(
    raw_df: DataFrame,
    customers: DataFrame,
    options: ValidationOptions = DEFAULT_OPTIONS,
    scope_cols: Sequence[str] = (),
    keep: RowFilter | None = None,
) -> ValidationResult:
    """Validate orders against the given clean customers."""
    typed_df = cast_orders(
        _flag_parent_exists(
            raw_df, customers, "customer_id", scope_cols, "has_customer", keep
        ),
        options,
    )
    rules = [
        ValidationRule("invalid_order_ts", col("order_ts").isNotNull()),
        ValidationRule("invalid_status", col("status").isin(*ORDER_STATUSES)),
        ValidationRule("missing_customer_fk", col("has_customer")),
        ValidationRule("invalid_total_amount", col("total_not_negative")),
    ]
    return ValidationResult(ORDERS, typed_df, rules)


def validate_order_items(
    raw_df: DataFrame,
    orders: DataFrame,
    scope_cols: Sequence[str] = (),
    keep: RowFilter | None = None,
) -> ValidationResult:
    """Validate order lines against the given clean orders."""
    typed_df = cast_order_items(
        _flag_parent_exists(raw_df, orders, "order_id", scope_cols, "has_order", keep)
    )
    rules = [
        ValidationRule("non_positive_quantity", col("quantity_positive")),
        ValidationRule("non_positive_unit_price", col("price_positive")),
        ValidationRule("missing_order_fk", col("has_order")),
    ]
    return ValidationResult(ORDER_ITEMS, typed_df, rules)


def _flag_parent_exists(
    raw_df: DataFrame,
    parents: DataFrame,
    join_key: str,
    scope_cols: Sequence[str],
    flag_col: str,
    keep: RowFilter | None,
) -> DataFrame:
    """Flag rows whose parent exists. Only the join key is cast first, to avoid shuffling both raw and typed values."""
    parent_id = (
        _parse_id_column(join_key)
        if dict(raw_df.dtypes)[join_key] == "string"
        else col(join_key).cast("bigint")
    )
    parents = parents.select(*scope_cols, col(join_key).cast("bigint").alias("_parent"))
    add_flag = partial(flag_mostly_matching, keep=keep) if keep else flag_matching
    return add_flag(
        raw_df.withColumn("_parent", parent_id),
        parents,
        [*scope_cols, "_parent"],
        flag_col,
    ).drop("_parent")


def validate_entity(
    entity: Entity,
    raw_df: DataFrame,
    clean_tables: Tables,
    options: ValidationOptions = DEFAULT_OPTIONS,
    scope_cols: Sequence[str] = (),
    keep: RowFilter | None = None,
) -> ValidationResult:
    """Validate one entity. `clean_tables` holds the clean rows of its upstream entities.

    If `keep` is given to materialize the missing parent ids, the foreign key check does not shuffle a large entity.
    """
    if entity == CUSTOMERS:
        return validate_customers(raw_df, options, scope_cols)
    if entity == ORDERS:
        return validate_orders(
            raw_df, clean_tables[CUSTOMERS.name], options, scope_cols, keep
        )
    return validate_order_items(raw_df, clean_tables[ORDERS.name], scope_cols, keep)


def validate_export(
    export: Tables,
    options: ValidationOptions = DEFAULT_OPTIONS,
    last_entity: Entity = ORDER_ITEMS,
) -> dict[str, ValidationResult]:
    """Validate entities up to and including `last_entity`, and return the results by entity name.

    Foreign keys are checked against the export itself, never against stored tables. For a large export, the missing
    parent ids are materialized eagerly so that downstream entities do not recompute their parents' validation.
    """
    results = {}
    clean_tables = {}
    keep = partial(materialize, label="missing_parents")
    for entity in ENTITIES[: ENTITIES.index(last_entity) + 1]:
        results[entity.name] = validate_entity(
            entity, export[entity.name], clean_tables, options, keep=keep
        )
        clean_tables[entity.name] = results[entity.name].clean()
    return results


def cast_export(export: Tables, options: ValidationOptions = DEFAULT_OPTIONS) -> Tables:
    """Cast every table in the export without validating it."""
    return {
        "customers": cast_customers(export["customers"], options).select(
            *CUSTOMERS.columns
        ),
        "orders": cast_orders(export["orders"], options).select(*ORDERS.columns),
        "order_items": cast_order_items(export["order_items"]).select(
            *ORDER_ITEMS.columns
        ),
    }


def count_outcomes(results: dict[str, ValidationResult]) -> DataFrame:
    """Count rows per entity and outcome, which is either `clean` or the rejection reason."""
    outcome = coalesce(REASON, lit("clean")).alias("outcome")
    outcomes = union_with_label(
        {name: result.rows.select(outcome) for name, result in results.items()},
        "entity",
    )
    return outcomes.groupBy("entity", "outcome").agg(count("*").alias("row_count"))


def rule_funnel(results: dict[str, ValidationResult]) -> DataFrame:
    """Count the rows that enter, fail and pass each rule, including rules with no failures."""
    return union_with_label(
        {name: _entity_rule_funnel(result) for name, result in results.items()},
        "entity",
    )


def _entity_rule_funnel(result: ValidationResult) -> DataFrame:
    steps, rows_in = [], count("*")
    for step_no, reason in enumerate(result.reasons, start=1):
        rows_failed = count_if(col(REASON) == reason)
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(reason).alias(REASON),
                rows_in.alias("rows_in"),
                rows_failed.alias("rows_quarantined"),
                (rows_in - rows_failed).alias("rows_out"),
            )
        )
        rows_in = rows_in - rows_failed
    return result.rows.agg(array(*steps).alias("steps")).select(inline("steps"))
