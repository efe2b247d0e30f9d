from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import raise_error, size, when

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import (
    assign_cyclic_weights,
    document_sizes,
    plan_mix,
    compute_source_targets,
    apply_mix_plan,
)
from tallyhouse.llm.queries import source_mix, plan_standard_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_words,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, data_folder, make_df, collect_rows

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def reference_targets(totals):
    """Allocate the budget by weight, repeatedly capping sources over their limit and redistributing the remainder."""
    weights = dict(
        zip(
            sorted(totals, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        uncapped = totals.keys() - capped
        budget_per_weight = (1.5 * sum(totals.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * totals[name]
            for name in uncapped
            if weights[name] * budget_per_weight > 2 * totals[name]
        }
        if not newly_capped:
            return {
                name: capped.get(name, weights[name] * budget_per_weight)
                for name in totals
            }
        capped |= newly_capped


def assert_standard_mix(plan_df, rows):
    sizes_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes_by_source[source].append(len(reference_words(text)))
    targets = reference_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    plan_rows = plan_df.collect()
    assert_same_rows(
        plan_df.select("doc_id", "size"),
        [(row[0], len(reference_words(row[1]))) for row in rows],
    )
    for source, sizes in sizes_by_source.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            row.source_size == sum(sizes)
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert all(0 <= row.copies <= 2 * bool(row.size) for row in source_rows)
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - targets[source])
            <= max(sizes) / 2 + 1e-6
        )


def test_edge_case_rows_meet_targets_and_are_replicated_as_planned(as_if_large):
    sources = cycle(["hot", "hot", "hot", "Zed", "é", "🙂", "\uffff", None])
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 37), None, next(sources))
        for doc_id in range(400)
    ]
    rows += [
        (500 + index, text, "en", "odd") for index, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(600, None, "en", "")]
    rows += [(700, "twice the same", "en", "hot")] * 2 + [
        (None, "no id", "en", None),
        (800, "w " * 9000, "en", "hot"),
    ]
    docs_df = make_documents_df(rows)
    plan_df = plan_standard_mix(docs_df)
    assert_standard_mix(plan_df, rows)

    sampled_df = apply_mix_plan(docs_df, plan_df)
    expected_counts = Counter()
    for row in plan_df.collect():
        expected_counts[row.doc_id] += row.copies
    assert Counter(row[0] for row in collect_rows(sampled_df)) == expected_counts
    assert set(collect_rows(sampled_df.drop("copy"))) <= set(
        collect_rows(docs_df.drop("copy"))
    )


def test_deep_tree_preserves_total_and_inclusion_probabilities_and_is_deterministic():
    sizes_df = make_df(
        [(doc_id, "only", 1 if doc_id % 2 else 40) for doc_id in range(4000)], SIZES
    )

    def sample_documents(df, seed):
        plan_df = plan_mix(
            df, make_df([("only", 1.0)], WEIGHTS), budget=0.3, seed=seed, fan_in=8
        )
        return {row.doc_id: row.size for row in plan_df.where("copies = 1").collect()}

    first_sample = sample_documents(sizes_df, 1)
    assert abs(sum(first_sample.values()) - 0.3 * 82_000) <= 20
    assert all(520 < count < 680 for count in Counter(first_sample.values()).values())
    assert (
        sample_documents(sizes_df.repartition(5), 1)
        == first_sample
        != sample_documents(sizes_df, 2)
    )


def test_heavily_duplicated_rows_do_not_skew_tree_nodes(monkeypatch):
    def duels_with_size_check(candidates, original_duels=mixing._duels):
        return when(size(candidates) < 200, original_duels(candidates)).otherwise(
            raise_error("A node is crowded.")
        )

    monkeypatch.setattr(mixing, "_duels", duels_with_size_check)
    sizes_df = make_df(
        [(None, "only", 10)] * 1500 + [(doc_id, "only", 10) for doc_id in range(500)],
        SIZES,
    )
    plan_rows = plan_mix(
        sizes_df, make_df([("only", 1.0)], WEIGHTS), budget=0.3
    ).collect()
    assert len(plan_rows) == 2000 and sum(row.copies for row in plan_rows) == 600
    assert 400 < sum(row.copies for row in plan_rows if row.doc_id is None) < 500


def test_splits_words_on_ascii_whitespace_only():
    rows = [
        (code_point, f"a{chr(code_point)}b")
        for code_point in [*range(0x102), 0x2003, 0x2028, 0x3000, 0x10FFFF]
    ]
    sizes_df = document_sizes(make_documents_df(rows)).select("doc_id", "size")
    assert_same_rows(
        sizes_df,
        [(code_point, len(reference_words(text))) for code_point, text in rows],
    )


def test_targets_match_hand_computed_values():
    sizes_df = make_df(
        [(1, "a", 10), (2, "b", 40), (3, "c", 150), (4, "unweighted", 0)], SIZES
    )
    weights_df = make_df([("a", 5.0), ("b", 2.0), ("c", 1.0), ("absent", 9.0)], WEIGHTS)
    # With a 300-word budget, a is capped at 20. Then b would get 187 and is capped at 80, leaving 200 for c.
    expected = [
        ("a", 10, 20.0),
        ("b", 40, 80.0),
        ("c", 150, 200.0),
        ("unweighted", 0, 0.0),
    ]
    assert_same_rows(compute_source_targets(sizes_df, weights_df, 1.5, 2), expected)


def test_empty_table():
    sizes_df = document_sizes(make_documents_df([]))
    assert plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1])).isEmpty()


def test_report_on_sample_documents(spark):
    result_df = source_mix(spark, data_folder("sf0.001"))
    assert result_df.where("taken != copies * size").isEmpty()
    assert_standard_mix(
        result_df, read_sample_table("documents", "doc_id", "text", "lang", "source")
    )
