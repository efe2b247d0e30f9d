from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.storage import save_result
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text
from tests.support import data_folder, make_df, collect_rows

# Two synthetic languages with disjoint alphabets, a repeated passage and a benchmark item.
AA, ZZ = "aeimn", "ouxzk"
PASSAGE = generate_text(900, 60, AA)
ITEM = generate_text(901, 15, AA)
CLEAN_DOCS = [
    (
        seed,
        generate_text(seed, 120, (AA, ZZ)[seed % 2]),
        ("aa", "zz")[seed % 2],
        f"s{seed % 3}",
    )
    for seed in range(30)
]
DIRTY_DOCS = [
    (40, None, None, None),
    (41, "", "aa", "s0"),
    (42, "12 34", "aa", "s0"),
    CLEAN_DOCS[0],
    (43, *CLEAN_DOCS[1][1:]),
    (44, replace_random_words(CLEAN_DOCS[2][1], 1, 2), "aa", "s1"),
    (45, f"{generate_text(45, 99, AA)}+{PASSAGE}", "aa", "s1"),
    (46, f"{PASSAGE}-{generate_text(46, 99, AA)}", None, None),
    (47, f"{generate_text(47, 99, AA)} {ITEM}", "aa", "s2"),
    (None, generate_text(48, 20_000, ZZ), "zz", "s2"),
]


@pytest.fixture
def folder(tmp_path):
    make_df([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def iter_stage_outputs(spark, docs_df, folder):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = save_result(stage(spark, docs_df, folder), name)
        yield docs_df


def test_each_stage_removes_only_its_targeted_dirty_data(spark, folder):
    docs_df = make_documents_df([*CLEAN_DOCS, *DIRTY_DOCS])
    *cleaned_dfs, mixed_df = iter_stage_outputs(spark, docs_df, folder)
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in cleaned_dfs)
    id_counts = [
        Counter(row[0] for row in collect_rows(stage_df))
        for stage_df in (docs_df, *cleaned_dfs)
    ]
    assert [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:])
    ] == [[40, 41, 42], [0, 43, 44], [], [47]]

    changed_docs = {
        row[0]: (row[1], row[4])
        for row in set(collect_rows(cleaned_dfs[-1])) - set(collect_rows(docs_df))
    }
    expected_texts = {
        45: f"{generate_text(45, 99, AA)}+",
        46: f"-{generate_text(46, 99, AA)}",
    }
    assert changed_docs == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert set(collect_rows(mixed_df.drop("copy"))) <= set(
        collect_rows(cleaned_dfs[-1].drop("copy"))
    )
    assert set(collect_rows(mixed_df.select("copy"))) == {(1,), (2,)}


def test_every_stage_handles_empty_table(spark, folder):
    assert all(
        stage_df.isEmpty()
        for stage_df in iter_stage_outputs(spark, make_documents_df([]), folder)
    )


def test_run_on_sample_documents(spark):
    mixed_df = corpus_pipeline.run(spark, data_folder("sf0.001"))
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert mixed_df.count() == mixed_df.select("text", "copy").distinct().count() > 200
