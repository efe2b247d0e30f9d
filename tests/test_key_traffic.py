"""Tests for detecting duplicate, existing and missing keys in large loads without shuffling each record or key."""

from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import col
from tallyhouse.operators import dedup, joins
from tallyhouse.sources.folders import materialize
from tests.support import (
    assert_same_rows,
    customer,
    make_df,
    order,
    collect_rows,
    stored_item,
)

# IDs at the boundaries of 64-bit bitmap words and of the bigint range.
BOUNDARY_IDS = [
    -(2**63),
    -(2**63) + 63,
    -65,
    -64,
    -1,
    0,
    1,
    63,
    64,
    2**63 - 64,
    2**63 - 1,
]


def get_shuffle_write_metric(spark, unit):
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter(f"shuffle{unit}Written").getCount()


@pytest.mark.parametrize("sieve_words", [1, 2**20])
def test_sparse_dedup_matches_window_dedup(as_if_large, monkeypatch, sieve_words):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", sieve_words)
    keys = [*range(100), *range(20), None, None, None]
    records = [
        (key, position, (True, True, False, None)[position % 7 % 4])
        for position, key in enumerate(keys)
    ]
    df = make_df(records + records[50:60] * 3, "key int, place int, competes boolean")
    args = df, ["key"], ["place"], "first", col("competes")
    assert_same_rows(
        dedup.flag_first_sparse_duplicates(*args), collect_rows(dedup.flag_first(*args))
    )


@pytest.mark.parametrize(("key_type", "convert"), [("bigint", int), ("string", str)])
def test_bitmap_distinguishes_existing_from_missing_keys(
    as_if_large, key_type, convert
):
    keys = [(convert(boundary_id),) for boundary_id in BOUNDARY_IDS]
    child_df, parent_df = (
        make_df([*key_rows, (None,)], f"key {key_type}")
        for key_rows in (keys, keys[1::2] * 2)
    )
    flagged_df = joins.flag_mostly_matching(
        child_df, parent_df, ["key"], "found", partial(materialize, label="keys")
    )
    assert_same_rows(
        flagged_df, [(None, False), *[(*key, key in keys[1::2]) for key in keys]]
    )
    assert_same_rows(
        joins.count_matching(child_df, parent_df, ["key"], "rows", unique=True), [(5,)]
    )
