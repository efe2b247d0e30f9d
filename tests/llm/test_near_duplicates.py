import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates as grouping
from tallyhouse.llm.arrays import RaggedArray, align_batches_to_groups
from tallyhouse.llm.group_links import plan_blocks, spanning_links
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.odd_sketch import OddSketcher
from tallyhouse.llm.queries import near_duplicates
from tallyhouse.llm.shingles import intersection_size, shingle_sets
from tallyhouse.llm.storage import save_result
from tallyhouse.operators.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    reference_near_duplicates,
    reference_shingles,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, data_folder, make_df


def test_groups_match_brute_force_across_multiple_blocks(as_if_large):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    tie_words = generate_text(3, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 9,
        base_text.upper().replace("É", "é"),
        "ha " * 9,
        "ha " * 50_000,
    ]
    texts += [replace_random_words(base_text, seed, seed % 9) for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [" ".join(tie_words), " ".join(tie_words[:79]), " ".join(tie_words[26:])]
    texts += [
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 1, 500),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (900, generate_text(5, 40)),
        (900, generate_text(5, 40)),
        (900, base_text),
        (None, base_text),
    ]
    assert_same_rows(
        near_duplicate_groups(make_documents_df(rows), block_docs=8),
        reference_near_duplicates(rows),
    )


def test_empty_table():
    assert near_duplicate_groups(make_documents_df([])).isEmpty()


def test_query_matches_reference_on_sample_documents(spark):
    expected = reference_near_duplicates(
        read_sample_table("documents", "doc_id", "text")
    )
    assert_same_rows(near_duplicates(spark, data_folder("sf0.001")), expected)


def test_skewed_group_is_split_and_edge_count_is_bounded():
    def make_pair_matcher(members):
        assert len(members) < 600
        ids = members["doc_id"].to_numpy()
        # All documents match each other, except the last, which matches only its predecessor.
        return lambda left, right: (np.maximum(ids[left], ids[right]) < 2999) | (
            ids[left] + ids[right] == 2999 + 2998
        )

    members_df = make_df(
        [(7, doc_id, 1 / 50) for doc_id in range(3000)],
        "group long, doc_id long, weight double",
    )
    edges_df = save_result(
        spanning_links(
            plan_blocks(members_df, save_result), [], make_pair_matcher, save_result
        ),
        "links",
    )
    assert edges_df.count() < 3100
    assert_same_rows(
        connected_components(edges_df, "label", "root"),
        [(doc_id, 0) for doc_id in range(1, 3000)],
    )


def test_identical_rows_are_deduplicated_before_comparison(monkeypatch):
    def spy_build_spanning_edges(planned_df, *args):
        compared_row_counts.append(planned_df.count())
        return spanning_links(planned_df, *args)

    compared_row_counts = []
    monkeypatch.setattr(
        grouping, "spanning_links", spy_build_spanning_edges
    )  # NOTE: the target string must match the imported name of spanning_links.
    groups_df = near_duplicate_groups(
        make_documents_df(
            [
                (1, replace_random_words(generate_text(1, 150), 1, 1)),
                *[(2, generate_text(1, 150))] * 900,
            ]
        )
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [(1, 1), *[(2, 1)] * 900]
    )
    assert compared_row_counts[-1] == 2


def test_hashed_shingle_intersections_match_reference():
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", "A b  c\nd e f"]
    texts += ["x" * 99, "x" * 98 + "y", "abcdefgh12345678", "12345678abcdefgh"]
    hashed_shingles = shingle_sets(pa.array(["skipped", *texts])[1:], 5)
    for left_index, left_text in enumerate(texts):
        for right_index, right_text in enumerate(texts):
            assert intersection_size(
                hashed_shingles.row(left_index), hashed_shingles.row(right_index)
            ) == len(reference_shingles(left_text) & reference_shingles(right_text))


@pytest.mark.parametrize(("shared", "error"), [(300, 0.04), (360, 0.025), (392, 0.012)])
def test_sketch_error_decreases_with_similarity_without_false_negatives(shared, error):
    sketcher = OddSketcher()
    set_size = (400 + shared) // 2
    unions = np.random.default_rng(shared).integers(0, 2**64, (1000, 400), np.uint64)
    sides = [
        RaggedArray.of_lengths(side.ravel(), np.full(1000, set_size))
        for side in (unions[:, :set_size], unions[:, -set_size:])
    ]
    (left_bands, left_sketches), (right_bands, right_sketches) = map(
        sketcher.sign, sides
    )
    estimates = sketcher.estimate(left_sketches, right_sketches)
    assert abs(estimates.mean() - shared / 400) < 0.005 and estimates.std() < error
    assert (estimates >= sketcher.least_estimate).all() and (
        left_bands == right_bands
    ).any(axis=1).all()
    assert (
        sketcher.estimate(left_sketches[1:], right_sketches[:-1])
        < sketcher.least_estimate
    ).all()


def test_batches_never_split_a_group():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1], [1, 2], [3], [3, 4, 5], [5])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ] == [[1] * 4, [2], [3, 3, 4], [5, 5]]
