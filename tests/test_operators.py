"""Tests comparing the generic operators with brute-force results on skewed data (one key has a third of the rows)."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import components, windows
from tallyhouse.operators.baskets import frequent_pairs
from tallyhouse.operators.dedup import flag_first
from tallyhouse.operators.frames import conform_to_schema, scrub_null_tokens
from tallyhouse.operators.joins import flag_matching, lookup_join
from tallyhouse.operators.ranks import top_n_with_ties
from tallyhouse.operators.typos import find_one_edit_pairs
from tallyhouse.schemas import ORDER_ITEMS
from tallyhouse.session import overridden
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    collect_rows,
)

# Adaptive query execution (AQE) thresholds, scaled down for the small test datasets.
TINY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def create_skewed_facts(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id END AS key"
    return spark.range(0, 6000, numPartitions=24).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_lookup_join_matches_plain_join(spark, as_if_large, how):
    fact_df = create_skewed_facts(spark)
    dim_df = spark.range(0, 6000, 2).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        lookup_join(fact_df, dim_df, ["key"], how),
        collect_rows(fact_df.join(dim_df, "key", how)),
    )


def test_shuffle_lookup_join_reduces_skew_from_duplicates_and_null_keys(
    spark, as_if_large
):
    fact_df = create_skewed_facts(spark)
    dim_df = spark.range(6000).selectExpr("id % 5000 AS key").groupBy("key").count()
    with overridden(spark, TINY_PARTITIONS):
        assert largest_partition_share(fact_df.join(dim_df, "key", "left")) > 1 / 3
        assert (
            largest_partition_share(lookup_join(fact_df, dim_df, ["key"], "left"))
            < 1 / 4
        )


def test_broadcast_fact_keys_filter_large_table_before_shuffle(spark):
    existing_df = spark.range(3_000_000).toDF("key")
    flagged_df = flag_matching(
        make_df([(5,), (5,), (-1,)], "key bigint"), existing_df, ["key"], "is_stored"
    )
    assert_same_rows(flagged_df, [(5, True), (5, True), (-1, False)])
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    nodes_above_scan = re.findall(
        r"BroadcastHashJoin|Exchange", plan[: plan.index("Range (")]
    )
    assert nodes_above_scan[-1] == "BroadcastHashJoin"


def test_flag_first_flags_one_row_per_key_without_skew(spark, as_if_large):
    flagged_df = flag_first(
        create_skewed_facts(spark), ["key"], ["key"], "first", among=col("key") < 10
    )
    assert_same_rows(flagged_df.where("first").select("key"), [(0,), (1,), (4,), (7,)])
    assert largest_partition_share(flagged_df.where("NOT first")) < 1 / 4


def test_dedup_and_lookup_join_are_stable_after_shuffle_output_loss(spark, as_if_large):
    fact_df = create_skewed_facts(spark).repartition(12)
    joined_df = lookup_join(
        flag_first(fact_df, ["key"], ["key"], "first"),
        spark.range(6000).toDF("key"),
        ["key"],
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    existing_shuffle_ids = get_shuffle_ids(map_output_tracker)
    baseline_counts = Counter(joined_df.collect())
    for shuffle_id in get_shuffle_ids(map_output_tracker) - existing_shuffle_ids:
        map_output_tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().blockManagerId()
        )
    assert Counter(joined_df.collect()) == baseline_counts
    assert (baseline_counts[0, True], baseline_counts[0, False]) == (1, 1999)


def get_shuffle_ids(map_output_tracker) -> set[int]:
    return set(
        map(int, map_output_tracker.shuffleStatuses().keySet().mkString(" ").split())
    )


def test_sliced_windows_match_unsliced_windows(as_if_large):
    rng = Random(1)
    keys = [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(20)}"]) for _ in range(200)
    ]
    rows = [(key, n, rng.randrange(9)) for n, key in enumerate(keys)]
    groups, expected = defaultdict(list), []
    for key, n, value in rows:
        groups[key].append((n, value))
    for group_rows in groups.values():
        row_ids, values = zip(*group_rows)
        window_rows = zip(
            row_ids, [None, *row_ids], [*row_ids[1:], None], accumulate(values)
        )
        expected += [(*row, row_ids[0], sum(values)) for row in window_rows]

    window = windows.SlicedWindow.over(
        make_df(rows, "key string, n int, value int"), ["key"], ["n"]
    )
    result = window.compute(
        before=windows.previous_row("n"),
        after=windows.next_row("n"),
        so_far=windows.running_sum("value"),
        head=windows.first_row("n"),
        total=windows.group_sum("value"),
    )
    assert window.sliced.where("key = 'hot'").select("_slice").distinct().count() > 2
    flat_df = result.rows.selectExpr(
        "n",
        "before.n AS before",
        "after.n AS after",
        "so_far",
        "head.n AS head",
        "total",
    )
    assert_same_rows(flat_df, expected)


def test_expand_range_distributes_long_range_across_partitions(monkeypatch):
    monkeypatch.setattr(windows, "RANGE_CHUNK", 7)
    ranges_df = make_df([(2, 500), (2, 1), (5, 5)], "first bigint, last bigint")
    expanded_df = windows.expand_range(ranges_df, col("first"), col("last"), "n")
    assert_same_rows(expanded_df.select("n"), [(n,) for n in [*range(2, 501), 5]])
    assert largest_partition_share(expanded_df) < 1 / 3


def test_top_n_keeps_ties_and_leaves_rank_gaps():
    scores_df = make_df([(value,) for value in (9, 9, 7, 7, 7, 5)], "score int")
    assert_same_rows(
        top_n_with_ties(scores_df, "score", 3, "rank"), [(9, 1)] * 2 + [(7, 3)] * 3
    )


@pytest.mark.parametrize("links_per_contraction", [1, 10_000])
def test_connected_components_on_chain_star_and_cycle(
    spark, monkeypatch, links_per_contraction
):
    chain = Random(2).sample(range(-20, 20), 40)
    star = [(130, n) for n in range(100, 130)]
    cycle = [(201, 202), (202, 200), (200, 201)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, (7000, 7000)]
    expected = [
        (n, root)
        for root, last in ((-20, 19), (100, 130), (200, 202))
        for n in range(root + 1, last + 1)
    ]
    monkeypatch.setattr(components, "BATCHES_PER_CONTRACTION", 1)
    with overridden(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_contraction)},
    ):
        assert_same_rows(
            components.connected_components(
                make_df(edges * 2, "a bigint, b bigint"), "a", "b"
            ),
            expected,
        )


def test_connected_components_on_random_graph_across_partitions(spark, as_if_large):
    rng, component_by_node = Random(3), {node: {node} for node in range(3000)}
    edges = [tuple(rng.sample(range(3000), 2)) for _ in range(1800)]
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        edges_df = make_df(edges, "a bigint, b bigint").repartition(8)
        assert_same_rows(components.connected_components(edges_df, "a", "b"), expected)


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_one_edit_pairs_match_brute_force_for_short_and_long_strings():
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé😀", repeat=length)
    ]
    texts = sorted([*texts, "x" * 2000 + "y", "x" * 2000 + "z", "stray" * 1_000_000])
    pairs_df = find_one_edit_pairs(
        make_df(enumerate(texts), "n bigint, word string"), "word", "n"
    )
    expected = [
        (a, b, m, n)
        for (m, a), (n, b) in combinations(enumerate(texts), 2)
        if is_one_edit_apart(a, b)
    ]
    assert_same_rows(pairs_df, expected)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_with_big_baskets(min_baskets):
    rng = Random(3)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 12, 9, 6] + [1, 2, 3, 4] * 8
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    items_df = make_df(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_same_rows(frequent_pairs(items_df, min_baskets, big_basket=5), expected)


def test_frequent_pairs_counts_large_basket_without_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = make_df(
        [(1, 7), (1, 8), (2, 7), (2, 8), (2, 9)], "basket bigint, item bigint"
    )
    assert collect_rows(frequent_pairs(large_basket_df.union(small_baskets_df), 3)) == [
        (7, 8, 3, 3, 3)
    ]


def test_null_tokens_are_scrubbed_from_selected_columns_only():
    df = make_df(
        [("Nat", "NONE", float("nan")), ("Nat", " nan", 1.5)],
        "name string, note string, amount double",
    )
    assert collect_rows(scrub_null_tokens(df, ["note", "amount"])) == [
        ("Nat", None, None),
        ("Nat", " nan", 1.5),
    ]


def test_conform_to_schema_reorders_drops_and_adds_columns():
    df = make_df([("x", "MUG-1", 10)], "till string, sku string, order_id int")
    assert collect_rows(conform_to_schema(df, ORDER_ITEMS.raw_schema)) == [
        ("10", None, "MUG-1", None, None, None)
    ]


def test_one_edit_pairs_scale_to_very_long_strings():
    text = "".join(Random(4).choices("abcdef", k=200_000))
    texts = [
        text,
        text[:99_999] + "é" + text[100_000:],
        text[:7] + text[8:],
        text[::-1],
    ]
    pairs_df = find_one_edit_pairs(
        make_df(enumerate(texts), "n bigint, word string"), "word", "n"
    )
    assert sorted(map(sorted, collect_rows(pairs_df.select("n_a", "n_b")))) == [
        [0, 1],
        [0, 2],
    ]
