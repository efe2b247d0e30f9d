import pytest

from tallyhouse.llm.licence_texts import NAMES, NOTICES, Template
from tallyhouse.llm.licences import LicenceIndex, scan_licences
from tallyhouse.llm.queries import document_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_words,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, collect_rows

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
MIT_GRANT = NOTICES[0].text


def reference_licence_mentions(doc_id, text):
    words = reference_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    starts = range(len(words))
    matches = [
        (start, label)
        for start in starts
        for label, phrase in PHRASES.items()
        if words[start : start + len(phrase)] == phrase
    ]
    positions = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def scan_texts(texts, templates=NAMES + NOTICES):
    docs_df = make_documents_df(list(enumerate(texts)))
    matches_df = scan_licences(docs_df, LicenceIndex.build(docs_df, templates))
    return [
        row[1:]
        for row in sorted(collect_rows(matches_df.select("doc_id", "labels", "score")))
    ]


def test_licence_mentions_match_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT-License;mit_LICENSE apache\nlicense General  Public License",
        "public license mit apache mit license license",
        "license general public",
        "submit license, MİT license, mit licensed, mit\u00a0license, general the public license",
        f"{generate_text(1, 50_000)} Apache License",
        "mit license " * 3000,
        *(
            f"mit{chr(code_point)}license"
            for code_point in [*range(0x102), 0x2003, 0xFFFF, 0x10000, 0x10FFFF]
        ),
    ]
    rows = [
        *read_sample_table("documents", "doc_id", "text"),
        *enumerate(texts, 1000),
        *[(None, "mit license")] * 2,
    ]
    make_documents_df(rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = document_licences(spark, str(tmp_path))
    table = result_df.toArrow()
    assert_same_rows(
        table.drop_columns(["labels", "score"]),
        [reference_licence_mentions(*row) for row in rows],
    )
    for *_, base_labels, labels, score in collect_rows(table):
        assert {*base_labels.split(",")} <= {"", *labels.split(",")} and 0 <= score <= 1
    assert not any(
        operator in result_df._jdf.queryExecution().executedPlan().toString()
        for operator in ("Python", "Exchange")
    )


def test_detects_every_notice_embedded_in_text():
    matches = scan_texts(
        [
            f"{generate_text(1, 20)} {notice.text} {generate_text(2, 20)}"
            for notice in NOTICES
        ]
    )
    assert all(
        notice.label in labels and score == 1
        for notice, (labels, score) in zip(NOTICES, matches)
    )


def test_small_edits_lower_score_and_key_phrases_are_required():
    reworded = MIT_GRANT.replace("hereby ", "").replace(
        "any person", "each and any person"
    )
    shuffled = (
        " ".join(sorted(MIT_GRANT.split())) + " free of charge without restriction"
    )
    (labels, score), *non_matches = scan_texts(
        [reworded, MIT_GRANT.replace("free of charge", "for a charge"), shuffled, None]
    )
    assert labels == ("mit",) and 0.75 <= score < 1
    assert non_matches == [((), 0)] * 3


def test_distinguishes_licence_variants():
    assert scan_texts(["Licensed under CC BY-NC 4.0.", "CC BY 4.0"]) == [
        (("cc-by-nc",), 1),
        (("cc-by",), 1),
    ]


def test_custom_templates():
    assert scan_texts(
        ["the Beerware terms", "beer ware"], [Template("beer", "beerware")]
    ) == [(("beer",), 1), ((), 0)]
    with pytest.raises(ValueError, match="without words"):
        scan_texts([], [Template("none", "...")])


def test_empty_table():
    assert scan_texts([]) == []
