import pytest

from tallyhouse.llm.language import LanguageModel, drop_unidentified, identify_languages
from tallyhouse.llm.queries import document_languages
from tests.llm.corpus import make_documents_df, generate_text, read_sample_table
from tests.support import assert_same_rows, data_folder, collect_rows

# Two synthetic languages with disjoint alphabets.
LETTERS = {"aa": "aeimn", "zz": "ouxzk"}
LABELLED = [
    (seed, generate_text(seed, 150, LETTERS[lang]), lang)
    for lang in LETTERS
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model():
    return LanguageModel.fit(
        make_documents_df(
            [
                *LABELLED,
                (90, None, "nn"),
                (91, "123", "nn"),
                (92, generate_text(1, 99), None),
            ]
        )
    )


def predict_languages(model, texts):
    rows = sorted(
        collect_rows(
            identify_languages(make_documents_df(list(enumerate(texts))), model)
        )
    )
    return [(lang, round(score, 2), rejected) for _, lang, score, _, rejected in rows]


def test_held_out_accuracy_on_sample_documents(spark):
    true_labels = dict(
        read_sample_table("documents", "doc_id", "lang", folder=data_folder("sf0.01"))
    )
    rows = document_languages(spark, data_folder("sf0.01")).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) / len(is_correct) > 0.99
    assert sum(row.rejected for row in rows) / len(rows) < 0.005
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_of_long_documents(model):
    assert predict_languages(
        model,
        [
            generate_text(50, 2000, LETTERS["aa"])
            + generate_text(51, 40_000, LETTERS["zz"])
        ],
    ) == [("zz", 1.0, False)]


def test_classifies_short_texts(model):
    texts = [
        " ".join(generate_text(3, 150, LETTERS[lang]).split()[70:72])
        for lang in LETTERS
    ]
    assert [
        (lang, rejected) for lang, _, rejected in predict_languages(model, texts)
    ] == [("aa", False), ("zz", False)]


def test_shared_header_does_not_dominate_dictionaries():
    rows = [
        (seed, "header " * 200 + generate_text(seed, 2000, LETTERS["aa"]), "aa")
        for seed in range(20)
    ]
    words = LanguageModel.fit(make_documents_df(rows)).dictionaries["aa"].split()
    assert words.count(b"header") < len(words) / 3


def test_texts_without_letters_are_undetermined(model):
    assert predict_languages(model, [None, "", " 12 ?! 🙂"]) == [("und", 0.0, True)] * 3


def test_tie_resolves_to_first_language_and_is_rejected(model):
    assert predict_languages(model, ["Ж"]) == [("aa", 0.5, True)]


def test_fit_ignores_ids_order_duplicates_and_unusable_rows(model):
    assert (
        LanguageModel.fit(
            make_documents_df(
                [(None, *row[1:]) for row in [*LABELLED[::-1], *LABELLED[:1] * 99]]
            )
        )
        == model
    )


def test_fit_raises_on_too_many_languages():
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(make_documents_df(LABELLED), sample_docs=3, max_languages=1)


def test_model_fit_on_empty_table_predicts_undetermined():
    empty_model = LanguageModel.fit(make_documents_df([]))
    assert predict_languages(empty_model, []) == [] and predict_languages(
        empty_model, ["words"]
    ) == [("und", 0.0, True)]


def test_filter_keeps_identified_rows_unchanged(model):
    identified_rows = [(None, generate_text(60, 40, LETTERS["aa"]), None, None)] * 2
    assert_same_rows(
        drop_unidentified(
            make_documents_df([*identified_rows, (1, None), (2, "Ж")]), model
        ),
        collect_rows(make_documents_df(identified_rows)),
    )
