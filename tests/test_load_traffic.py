"""Tests that foreign key checks on a large load do not shuffle full records."""

from contextlib import contextmanager
from datetime import date
from functools import partial
from random import Random

import pytest

from tallyhouse.operators import joins
from tallyhouse.session import overridden
from tallyhouse.sources.folders import materialize
from tests.support import (
    assert_same_rows,
    customer,
    make_df,
    make_item,
    order,
    write_tables,
)

LINES, CATEGORY_BYTES = 400, 10_000


@pytest.fixture(scope="module")
def wide_export(tmp_path_factory):
    """Write an export with random item categories to defeat shuffle compression. One item in 20 is orphaned."""
    rng = Random(1)
    items = [
        make_item(
            "10" if n % 20 else "11",
            str(n),
            category=rng.randbytes(CATEGORY_BYTES // 2).hex(),
        )
        for n in range(LINES)
    ]
    folder = tmp_path_factory.mktemp("wide")
    return write_tables(
        folder, raw_customers=[customer()], raw_orders=[order()], raw_order_items=items
    )


@contextmanager
def shuffling_little(spark):
    """Assert that the block's shuffle write is nonzero and less than half the size of the order items."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    bytes_counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    initial_bytes = bytes_counter.getCount()
    yield
    assert 0 < bytes_counter.getCount() - initial_bytes < LINES * CATEGORY_BYTES / 2


@pytest.mark.parametrize(
    ("threshold", "sieve_words"), [("-1", 1), ("-1", 2**20), ("20k", 2**20)]
)
def test_flag_mostly_matching_is_equivalent_to_join(
    spark, monkeypatch, threshold, sieve_words
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", sieve_words)
    keys = [(day, key) for day in ("a", "b", None) for key in (None, *range(-30, 30))]
    parent_keys = {
        (day, key) for day, key in keys if key is None or key % 3 or day == "b"
    }
    child_df = make_df(keys * 20, "day string, key int")
    parent_df = make_df([*parent_keys] * 20, "day string, key bigint")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        flagged_df = joins.flag_mostly_matching(
            child_df,
            parent_df,
            ["day", "key"],
            "found",
            partial(materialize, label="keys"),
        )
        assert_same_rows(
            flagged_df,
            [(*key, key in parent_keys and None not in key) for key in keys * 20],
        )


def test_count_matching_uses_single_shuffle(as_if_large):
    incoming_df = make_df(
        [(1, 1), (1, 1), (1, 2), (2, None), (3, 1)], "id bigint, line int"
    )
    existing_df = make_df(
        [(1, 1), (1, 1), (2, None), (3, 1), (4, 1)], "id bigint, line int"
    )
    match_count_df = joins.count_matching(
        incoming_df, existing_df, ["id", "line"], "rows"
    )
    assert (
        match_count_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert_same_rows(match_count_df, [(3,)])
    assert_same_rows(
        joins.count_matching(incoming_df.limit(0), existing_df, ["id", "line"], "rows"),
        [(0,)],
    )
