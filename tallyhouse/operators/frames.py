"""Utilities for reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.text import is_null_token
from tallyhouse.session import set_if_unset


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str | int, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a `label` column that identifies each row's source DataFrame."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def combine_on_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Merge DataFrames in one shuffle instead of several joins. `key` must be unique in each and the only shared column."""
    unioned = union_all(dfs)
    return unioned.groupBy(key).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name != key]
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`, dropping extra columns and filling missing ones with null."""
    existing_cols = set(rows.columns)
    return rows.select(
        *[
            (col(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def scrub_null_tokens(
    rows: DataFrame, columns: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Replace tokens such as `nan` and `None` with null in the given columns, optionally counting them per row.

    The caller chooses the columns because a token can be valid data: `Nat` is also a first name.
    """
    column_exprs = {name: when(~is_null_token(name), col(name)) for name in columns}
    if count_col:
        column_exprs[count_col] = sum(
            (is_null_token(name).cast("int") for name in columns), lit(0)
        )
    return rows.withColumns(column_exprs)


def summary_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side metrics, such as one row per table written."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    # Without this setting, Spark does not split the skewed partitions of a join that is being cached.
    set_if_unset(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    )
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
