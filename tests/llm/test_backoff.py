from math import log10

import pytest

from tallyhouse.llm.backoff import compute_backoff_scores
from tallyhouse.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_backoff_scores,
    generate_text,
    read_sample_table,
)
from tests.support import data_folder, collect_rows


def assert_scores(result_df, rows, order):
    def sort_and_flatten(scores):
        return [
            value
            for row in sorted(scores, key=lambda row: (str(row[0]), row[1:3]))
            for value in row[:4]
        ]

    ids, texts = zip(*rows)
    expected = [
        (doc_id, *score)
        for doc_id, score in zip(ids, reference_backoff_scores(texts, order))
    ]
    assert sort_and_flatten(collect_rows(result_df)) == pytest.approx(
        sort_and_flatten(expected)
    )


def test_scores_match_hand_computed_values():
    scores_df = compute_backoff_scores(
        make_documents_df([(1, "a b c x c"), (2, "A b c a b d"), (3, None)])
    )
    # a: 2/6. a b: 2/2. a b c: 1/2. x: out of vocabulary, three back-off steps. c: 1/6, two back-off steps.
    expected = log10(2 / 6 * 1 * 1 / 2 * 0.4**3 / 6 * 0.4**2 / 6)
    first_row, _, null_text_row = sorted(collect_rows(scores_df))
    assert first_row == pytest.approx((1, 5, 5, expected, 10 ** (-expected / 5)))
    assert null_text_row == (3, 0, 0, 0.0, None)


@pytest.mark.parametrize(
    ("order", "sizes"),
    [
        (3, {}),
        (1, {}),
        (5, {"block_words": 3000}),
        (2, {"block_words": 1000, "fan_in": 4}),
    ],
)
def test_scores_match_reference(order, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 9000,
        generate_text(0, 30_000, "ab"),
        *(generate_text(seed, seed * 5, "abc") for seed in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (99, "said twice"),
        (99, "said twice"),
        (None, "ha ha said ha"),
    ]
    assert_scores(
        compute_backoff_scores(make_documents_df(rows), order, **sizes), rows, order
    )


def test_handles_empty_input_blank_texts_and_single_document():
    assert compute_backoff_scores(make_documents_df([])).isEmpty()
    for rows in ([(1, None), (2, "")], [(1, "all alone")]):
        assert_scores(compute_backoff_scores(make_documents_df(rows)), rows, 3)


def test_report_on_sample_documents(spark):
    assert_scores(
        language_model_scores(spark, data_folder("sf0.001")),
        read_sample_table("documents", "doc_id", "text"),
        3,
    )
