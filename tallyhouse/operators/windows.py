"""Window functions over groups that may be too large for one task.

A standard window sends each group to a single task, or the entire table if it is unpartitioned. Here rows are
range-partitioned by (group, order) into equal-sized slices. Each slice is windowed independently, and the few groups
that span a slice boundary are corrected using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.folders import materialize

_GROUP, _SLICE = "_group", "_slice"

# Maximum number of rows that one task generates from a single input row in `expand_range`.
RANGE_CHUNK = 100_000


class WindowFunction(NamedTuple):
    """Callbacks to evaluate within a slice, summarize a slice, propagate summaries across slices and merge results."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def previous_row(*columns: str) -> WindowFunction:
    """Return `columns` of the previous row as a struct, or null for a group's first row."""
    return _adjacent_row(struct(*columns), lag, max_by)


def next_row(*columns: str) -> WindowFunction:
    """Return `columns` of the next row as a struct, or null for a group's last row."""
    return _adjacent_row(struct(*columns), lead, min_by)


def _adjacent_row(
    row: Column, step: Callable, boundary_agg: Callable
) -> WindowFunction:
    return WindowFunction(
        within=lambda window: step(row).over(window),
        summary=lambda sort_key: boundary_agg(row, sort_key),
        across=lambda summary, window: step(summary).over(window),
        merge=coalesce,
    )


def first_row(*columns: str) -> WindowFunction:
    """Return `columns` of the group's first row as a struct."""
    row = struct(*columns)
    return WindowFunction(
        within=lambda window: first(row).over(window),
        summary=lambda sort_key: min_by(row, sort_key),
        across=lambda summary, window: first(summary).over(window),
        merge=_coalesce_carried,
    )


def running_sum(value: Column | str) -> WindowFunction:
    """Sum a non-null value over the group's rows up to and including the current row."""
    return _windowed_sum(
        value,
        rows=(Window.unboundedPreceding, 0),
        slices=(Window.unboundedPreceding, -1),
    )


def group_sum(value: Column | str) -> WindowFunction:
    """Sum a non-null value over all rows in the group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return _windowed_sum(value, rows=unbounded_frame, slices=unbounded_frame)._replace(
        merge=_coalesce_carried
    )


def _windowed_sum(
    value: Column | str, rows: tuple[int, int], slices: tuple[int, int]
) -> WindowFunction:
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*rows)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(window.rowsBetween(*slices)),
        merge=lambda within, carried: within + coalesce(carried, lit(0)),
    )


def _coalesce_carried(within: Column, carried: Column) -> Column:
    return coalesce(carried, within)


@dataclass(frozen=True)
class SlicedWindow:
    """A DataFrame range-partitioned into slices, ready for `compute`."""

    sliced: DataFrame
    order: tuple[str, ...]

    @classmethod
    def over(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> SlicedWindow:
        """Range-partition `rows` by `group` (empty for a global window), then by `order`, ascending with nulls first.

        `order` must be unique within each group. Spark samples the range boundaries, so the slices are materialized to
        keep them stable across later stages and task retries.
        """
        keyed = rows.withColumn(_GROUP, struct(*group) if group else lit(0))
        sliced = keyed.repartitionByRange(*group, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(sliced, "slices"), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_GROUP, _SLICE)

    def where(self, condition: Column) -> SlicedWindow:
        """Filter rows, preserving their slice assignments for a subsequent `compute`."""
        return replace(self, sliced=self.sliced.where(condition))

    def compute(self, **functions: WindowFunction) -> SlicedWindow:
        """Add one column per named function."""
        window = Window.partitionBy(_GROUP, _SLICE).orderBy(*self.order)
        partial_results = self.sliced.withColumns(
            {name: function.within(window) for name, function in functions.items()}
        )
        merged = partial_results.join(
            broadcast(self._carries(functions)), [_GROUP, _SLICE], "left"
        ).withColumns(
            {
                name: function.merge(col(name), col("_carry")[name])
                for name, function in functions.items()
            }
        )
        return replace(self, sliced=merged.drop("_carry"))

    def _carries(self, functions: dict[str, WindowFunction]) -> DataFrame:
        """Compute the per-slice carry-over values for groups that span multiple slices.

        Such a group is always the last one in some slice, so both broadcast tables have at most two rows per slice.
        """
        last_groups = (
            self.sliced.groupBy(_SLICE).agg(F.max(_GROUP).alias(_GROUP)).select(_GROUP)
        )
        slice_summaries = (
            self.sliced.join(broadcast(last_groups), _GROUP, "left_semi")
            .groupBy(_GROUP, _SLICE)
            .agg(
                *[
                    function.summary(struct(*self.order)).alias(name)
                    for name, function in functions.items()
                ]
            )
        )
        window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        carry = struct(
            *[
                function.across(col(name), window).alias(name)
                for name, function in functions.items()
            ]
        )
        return slice_summaries.select(_GROUP, _SLICE, carry.alias("_carry"))


def expand_range(rows: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, splitting long ranges across tasks."""
    chunks = rows.where(start <= end).withColumn(
        "_from", explode(sequence(start, end, lit(RANGE_CHUNK)))
    )
    chunk_values = sequence("_from", least(col("_from") + (RANGE_CHUNK - 1), end))
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
    return repartitioned.withColumn(name, explode(chunk_values)).drop("_from")
