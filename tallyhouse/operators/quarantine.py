"""Utilities for quarantining invalid rows instead of dropping them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.times import utc_now, format_utc_timestamp
from tallyhouse.schemas import INGESTED_AT, REASON, SOURCE_FILE


class ValidationRule(NamedTuple):
    """A condition that each row must satisfy, and the failure reason to record if it is false or null."""

    reason: str
    holds: Column

    @property
    def fails(self) -> Column:
        return ~coalesce(self.holds, lit(False))


class ValidationSplit(NamedTuple):
    passed: DataFrame
    quarantined: DataFrame


def first_failure_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the reason of the first failed rule, or null. A single expression checks all rules in one pass."""
    return coalesce(
        *[when(rule.fails, rule.reason) for rule in rules], lit(None).cast("string")
    )


def quarantine_all(df: DataFrame, reason: str, source: Column | str) -> DataFrame:
    """Cast all columns to strings and add the reason and source. A string `source` is treated as a literal."""
    return _to_quarantine_rows(df, lit(reason), lit(source))


def split_by_rules(
    df: DataFrame, rules: Sequence[ValidationRule], source: Column | str
) -> ValidationSplit:
    """Split `df` into valid rows (unchanged) and quarantined rows (cast to strings, with their first failure reason)."""
    reason = first_failure_reason(rules)
    return ValidationSplit(
        df.where(reason.isNull()),
        _to_quarantine_rows(df.where(reason.isNotNull()), reason, lit(source)),
    )


def split(
    df: DataFrame, condition: Column, reason: str, source: Column | str
) -> ValidationSplit:
    """Split `df` on a single condition. Each row goes to exactly one output, even if the condition is null."""
    return split_by_rules(df, [ValidationRule(reason, condition)], source)


def add_ingested_at(
    quarantined: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp as a literal, so it stays the same if the DataFrame is recomputed."""
    return quarantined.withColumn(INGESTED_AT, lit(ingested_at or utc_now()))


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to strings. Timestamps are formatted in UTC regardless of the session time zone."""
    return df.select(*_string_columns(df))


def _string_columns(df: DataFrame) -> list[Column]:
    return [
        (
            format_utc_timestamp(name)
            if data_type == "timestamp"
            else col(name).cast("string")
        ).alias(name)
        for name, data_type in df.dtypes
    ]


def _to_quarantine_rows(df: DataFrame, reason: Column, source: Column) -> DataFrame:
    return df.select(
        *_string_columns(df), reason.alias(REASON), source.alias(SOURCE_FILE)
    )
