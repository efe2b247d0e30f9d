import pytest

from tallyhouse.llm.contamination import (
    ContainmentSearch,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    reference_containment,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder, make_df, collect_rows

# Synthetic benchmark items ranging from one word to several hundred.
ITEMS = [
    (size, generate_text(size, size)) for size in (1, 4, 5, 6, 14, 24, 59, 104, 700)
]
EDGE_CASE_ITEMS = [
    *ITEMS,
    ITEMS[4],
    (None, ITEMS[5][1]),
    (800, None),
    (801, ""),
    (802, "one"),
]


def make_items_df(items):
    return with_conflicting_columns(make_df(items, "item_id long, text string"))


@pytest.mark.parametrize(
    "search", [ContainmentSearch(), ContainmentSearch(percent=40, block_bytes=3000)]
)
def test_contamination_matches_reference(search):
    item_words = ITEMS[7][1].split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:79]),
        " ".join(item_words[:78]),
        " ".join([*item_words[:50], generate_text(9, 9000), *item_words[50:]]),
    ]
    texts += [
        f"{generate_text(-size, padding)}\n{item.title()} ."
        for size, item in ITEMS
        for padding in (0, 30, 30_000)
    ]
    texts += [item for _, item in ITEMS] + [
        replace_random_words(ITEMS[7][1], num_edits, num_edits)
        for num_edits in range(20)
    ]
    rows = [
        *enumerate(texts),
        (None, ITEMS[4][1]),
        (99, ITEMS[5][1]),
        (99, ITEMS[5][1]),
    ]
    matches_df = find_contamination(
        make_documents_df(rows), make_items_df(EDGE_CASE_ITEMS), search
    )
    assert_same_rows(
        matches_df, reference_containment(rows, EDGE_CASE_ITEMS, search.percent)
    )


def test_signature_size_increases_with_document_size_and_decreases_with_item_size():
    tune = ContainmentSearch().tune
    assert tune(512, 2**16)[0] < tune(8, 2**16)[0] == tune(8, 2**10)[0] + 6


def test_empty_tables():
    assert find_contamination(make_documents_df([]), make_items_df(ITEMS)).isEmpty()
    assert find_contamination(make_documents_df(ITEMS), make_items_df([])).isEmpty()


def test_filter_keeps_clean_rows_sharing_an_id_with_contaminated_rows():
    clean_rows = [
        (1, generate_text(1000, 50)),
        (None, generate_text(1001, 50)),
        (2, None),
        (2, None),
    ]
    docs_df = make_documents_df([*clean_rows, (1, ITEMS[5][1]), (None, ITEMS[6][1])])
    assert_same_rows(
        drop_contaminated(docs_df, make_items_df(ITEMS)),
        collect_rows(make_documents_df(clean_rows)),
    )


def test_report_on_sample_documents(spark):
    items = read_sample_table("benchmark", "item_id", "text")
    expected = reference_containment(
        read_sample_table("documents", "doc_id", "text"), items
    )
    assert expected
    assert_same_rows(benchmark_leaks(spark, data_folder("sf0.001")), expected)
