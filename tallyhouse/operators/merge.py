"""Upserts on tables with a unique key. Changes are detected and applied separately so they can be kept as a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallyhouse.operators.joins import lookup_join


def find_changes(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the source rows that are new or differ from the matching target row.

    Adds `change` (`inserted` or `updated`) and `before`, the existing target row as a struct.
    """
    row_struct = struct(*target.columns)
    joined = lookup_join(
        source, target.select(*key, row_struct.alias("before")), key, "left"
    )
    change_type = when(col("before").isNull(), "inserted").otherwise("updated")
    return joined.where(~row_struct.eqNullSafe(col("before"))).select(
        *target.columns, change_type.alias("change"), "before"
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `target` with `changes` upserted. Spark broadcasts a small change set, which avoids shuffling the target."""
    unchanged = target.join(changes.select(*key), list(key), "left_anti")
    return unchanged.select(*target.columns).union(changes.select(*target.columns))


def label_change_types(
    merged: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table as `inserted`, `updated` or `unchanged`."""
    return merged.join(changes.select(*key, "change"), list(key), "left").fillna(
        {"change": "unchanged"}
    )
