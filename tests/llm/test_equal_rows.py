from tallyhouse.llm.equal_rows import distinct_texts, number_duplicate_rows
from tallyhouse.llm.storage import save_result
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, make_df, largest_partition_share


def test_deduplicates_on_id_and_text(as_if_large):
    rows = [
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (3, None),
        (None, "a"),
        (None, None),
    ]
    assert_same_rows(
        distinct_texts(make_documents_df([*rows, *rows[2:] * 50]), save_result), rows
    )


def test_avoids_shuffle_when_ids_are_unique():
    texts_df = distinct_texts(
        make_df([(1, "a"), (2, "a")], "doc_id long, text string"), save_result
    )
    assert "Exchange" not in texts_df._jdf.queryExecution().executedPlan().toString()


def test_numbers_heavily_duplicated_rows_without_partition_skew():
    df = make_df(
        [(None, "x")] * 1001 + [(1, "x"), (1, "x"), (1, None)], "id long, kind string"
    )
    numbered_df = number_duplicate_rows(df, "n", chunk_rows=10)
    assert_same_rows(
        numbered_df,
        [
            *((None, "x", n) for n in range(1001)),
            (1, "x", 0),
            (1, "x", 1),
            (1, None, 0),
        ],
    )
    assert largest_partition_share(numbered_df) < 0.3
