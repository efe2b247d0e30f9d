"""Global ranking without an unpartitioned window. A rank is one plus the number of rows with a greater value."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    sort_array,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.windows import SlicedWindow, running_sum
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.folders import materialize


def top_n_with_ties(rows: DataFrame, measure: str, n: int, rank_col: str) -> DataFrame:
    """Return the top `n` rows by `measure`, including ties.

    Only the `n` largest values are collected into a sorted array; a row's rank is its value's first position in it.
    """
    top_values = rows.select(measure).orderBy(desc(measure)).limit(n)
    top_values_array = top_values.agg(
        sort_array(collect_list(measure), asc=False)
    ).scalar()
    return rows.withColumn(
        rank_col, array_position(top_values_array, col(measure))
    ).where(col(rank_col) > 0)


def with_ranks(rows: DataFrame, **measures: str) -> DataFrame:
    """Add one struct column per keyword argument, whose value names the non-null measure to rank by.

    The struct contains the row's `rank` and the `cumulative` sum of the measure over all rows ranked equal or higher.
    Only distinct values are sorted, so any number of tied rows costs the same as one.
    """
    ranked = rows = materialize(rows, "unranked")
    rank_tables = run_in_parallel(
        rows.sparkSession,
        [
            partial(_rank_distinct_values, rows, *named_measure)
            for named_measure in measures.items()
        ],
    )
    for measure, rank_table in zip(measures.values(), rank_tables):
        ranked = lookup_join(ranked, rank_table, [measure])
    return ranked


def _rank_distinct_values(rows: DataFrame, name: str, measure: str) -> DataFrame:
    histogram = rows.groupBy(col(measure).alias("value")).agg(count("*").alias("ties"))
    descending_window = SlicedWindow.over(
        histogram.withColumn("descending", -col("value")), [], ["descending"]
    )
    running_totals = descending_window.compute(
        places=running_sum("ties"), cumulative=running_sum(col("value") * col("ties"))
    )
    return running_totals.rows.selectExpr(
        f"value AS {measure}",
        f"struct(places - ties + 1 AS rank, cumulative) AS {name}",
    )
