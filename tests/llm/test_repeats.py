import hashlib

import pytest

from tallyhouse.llm import repeats
from tallyhouse.llm.queries import repeated_strings
from tallyhouse.llm.repeats import ShardingConfig, remove_repeats, with_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    segments_outside_spans,
    reference_repeated_spans,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, data_folder, collect_rows

PASSAGE = generate_text(1, 90)
LONG = generate_text(2, 25_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(seed, seed)} {PASSAGE[seed:]} {generate_text(-seed - 100, 30)}"
        for seed in range(3, 20)
    ),
    *(replace_random_words(PASSAGE, seed, 2) for seed in range(12)),
    *(
        f"<{marker}{generate_text(30, 99, 'xyz')[:length]}{marker}>"
        for length in (199, 200, 201)
        for marker in (length, 7)
    ),
    f"{generate_text(31, 50)} between {generate_text(31, 50)}",
    LONG,
    LONG[65_300:65_900],
    "a" * 200,
    "b" * 201,
    "c" * 70_000,
    "abcde" * 41,
    "ab " * 66 + "ab",
    generate_text(32, 60)[:150],
    generate_text(32, 60)[150:],
    generate_text(32, 60)[50:280],
]
ROWS = [
    *enumerate(TEXTS),
    *[(500, generate_text(40, 50))] * 2,
    (500, generate_text(41, 50)),
    (None, PASSAGE),
    (None, ""),
]


@pytest.mark.parametrize(
    ("min_bytes", "sharding"),
    [
        (200, ShardingConfig()),
        (
            200,
            ShardingConfig(
                segments_per_shard=400, segments_per_anchor=4, memory_bytes=2**20
            ),
        ),
        (13, ShardingConfig(segments_per_shard=500)),
    ],
)
def test_spans_match_brute_force(as_if_large, min_bytes, sharding):
    actual_df = with_repeats(make_documents_df(ROWS), min_bytes, sharding).select(
        "doc_id", "text", "repeats.start", "repeats.end"
    )
    expected = zip(
        ROWS, reference_repeated_spans([text for _, text in ROWS], min_bytes)
    )
    assert_same_rows(
        actual_df,
        [(*row, *(zip(*spans) if spans else [(), ()])) for row, spans in expected],
    )


def test_removal_preserves_other_columns_and_utf8_boundaries():
    # The two accented characters share their first UTF-8 byte, so the repeated span ends mid-character.
    docs_df = make_documents_df(
        [
            (1, f"A{PASSAGE}éa"),
            (2, f"B{PASSAGE}èb"),
            (3, PASSAGE),
            (4, None),
            (5, ""),
            (6, "alone"),
        ]
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    metadata_by_id = {row[0]: row[2:] for row in collect_rows(docs_df)}
    expected_texts = {1: "Aa", 2: "Bb", 4: None, 5: "", 6: "alone"}
    assert_same_rows(
        cleaned_df,
        [
            (doc_id, text, *metadata_by_id[doc_id])
            for doc_id, text in expected_texts.items()
        ],
    )


def test_identical_rows_are_deduplicated_before_sharding(monkeypatch):
    def spy_search_shards(texts_df, *args, search=repeats._search_shards):
        input_counts.append(texts_df.count())
        return search(texts_df, *args)

    input_counts = []
    monkeypatch.setattr(repeats, "_search_shards", spy_search_shards)
    actual_df = with_repeats(
        make_documents_df([(1, generate_text(41, 50)), *[(2, PASSAGE)] * 900])
    )
    expected = [(1, (), ()), *[(2, (0,), (len(PASSAGE.encode()),))] * 900]
    assert_same_rows(
        actual_df.select("doc_id", "repeats.start", "repeats.end"), expected
    )
    assert input_counts == [2]


def test_empty_table():
    assert with_repeats(make_documents_df([])).isEmpty()


def test_rejects_min_bytes_below_lower_bound():
    with pytest.raises(ValueError, match="min_bytes"):
        with_repeats(make_documents_df([]), 12)


def test_report_on_sample_documents(spark):
    ids, texts = zip(*read_sample_table("documents", "doc_id", "text"))
    expected = []
    for doc_id, text, spans in zip(ids, texts, reference_repeated_spans(texts, 200)):
        size = len(text.encode())
        retained_bytes = b"".join(segments_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(repeated_strings(spark, data_folder("sf0.001")), expected)
