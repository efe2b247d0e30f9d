import pytest
from pyspark.sql.functions import concat, size

from tallyhouse.llm.fingerprints import (
    ScaledSketch,
    fingerprint_to_hex,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    reference_shingles,
    generate_text,
)
from tests.support import assert_same_rows, make_df, collect_rows

SKETCH = ScaledSketch()
EVERYTHING = ScaledSketch(scale=1)
LONG_TEXT = generate_text(1, 60_000)
EXCERPT = " ".join(LONG_TEXT.split()[-2000:])


def compare_fingerprints(sketch, pairs):
    fingerprints_df = with_fingerprints(
        make_df(pairs, "a string, b string"), sketch, left="a", right="b"
    )
    columns = fingerprints_df["left"], fingerprints_df["right"]
    return collect_rows(
        fingerprints_df.select(
            sketch.containment(*columns), sketch.resemblance(*columns)
        )
    )


def test_unscaled_fingerprint_has_one_hash_per_shingle():
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ha " * 99, EXCERPT]),
        (None, "a b c d e f"),
        (None, "a b c d e f"),
    ]
    sizes_df = with_fingerprints(make_documents_df(rows), EVERYTHING).select(
        "doc_id", size("fingerprint")
    )
    assert_same_rows(
        sizes_df, [(doc_id, len(reference_shingles(text))) for doc_id, text in rows]
    )


def test_estimates_containment_for_texts_of_very_different_lengths():
    edited_text = replace_random_words(EXCERPT, 1, 200)
    exact_containment = len(
        reference_shingles(edited_text) & reference_shingles(LONG_TEXT)
    ) / len(reference_shingles(edited_text))
    pairs = [
        (EXCERPT, LONG_TEXT),
        (edited_text, LONG_TEXT),
        (LONG_TEXT, EXCERPT),
        (generate_text(2, 900), LONG_TEXT),
    ]
    subset, partial_overlap, superset, disjoint = compare_fingerprints(SKETCH, pairs)
    assert subset[0] == 1 and disjoint == (0, 0)
    assert partial_overlap[0] == pytest.approx(exact_containment, abs=0.1)
    assert superset == pytest.approx((1 / 30, 1 / 30), abs=0.01)


def test_short_and_empty_texts_only_match_equivalent_texts():
    pairs = [
        (None, ""),
        ("Two  words", "two words"),
        ("two words", "other words"),
        ("", EXCERPT),
        (EXCERPT, None),
    ]
    assert compare_fingerprints(SKETCH, pairs) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_merged_fingerprints_match_downsampled_union():
    texts = [
        None,
        "one",
        "two",
        generate_text(3, 9),
        EXCERPT,
        replace_random_words(EXCERPT, 1, 99),
    ]
    pairs_df = make_df([(a, b) for a in texts for b in texts], "a string, b string")
    merged = SKETCH.merge(SKETCH.of("a"), SKETCH.of("b"))
    assert pairs_df.where(
        merged != SKETCH.trim(concat(EVERYTHING.of("a"), EVERYTHING.of("b")))
    ).isEmpty()


def test_samples_one_in_eight_shingles_without_python_udf_or_shuffle():
    fingerprints_df = with_fingerprints(
        make_df([(LONG_TEXT,)], "text string").coalesce(1)
    ).select(fingerprint_to_hex("fingerprint"))
    assert len(fingerprints_df.first()[0]) / 16 == pytest.approx(60_000 / 8, rel=0.05)
    assert not any(
        operator in fingerprints_df._jdf.queryExecution().executedPlan().toString()
        for operator in ("Python", "Exchange")
    )


def test_empty_table():
    assert with_fingerprints(make_documents_df([])).isEmpty()
