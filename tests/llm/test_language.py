import pytest

from regsnap.llm import jobs
from regsnap.llm.language import (
    identify_languages,
    keep_languages,
    train_language_model,
)
from tests.llm.corpora import random_text, make_documents_df, with_conflicting_columns
from tests.made_up import make_df, count_values

# Synthetic alphabets use real language codes so that cs/sk and es/pt each form a language family.
ALPHABETS = {
    "cs": "aeikstřů",
    "sk": "aeikstľô",
    "es": "aolmnrñj",
    "pt": "aolmnrãç",
    "xx": "qwzyu",
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(n, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    return train_language_model(
        make_labelled_df(spark, [*rows, (None, "nl"), ("123", "it"), ("abc", None)])
    )


def test_distinguishes_languages_within_family(spark, model):
    assert model.families == [["cs", "sk"], ["es", "pt"], ["xx"]]
    rows = [
        (n, random_text("new", 12, alphabet).upper())
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    predictions = sorted(
        identify_languages(make_documents_df(spark, rows), model).collect()
    )
    assert [row.lang_pred for row in predictions] == list(ALPHABETS)
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{random_text(1, 20_000, ALPHABETS['cs'])} {random_text(2, 100_000, ALPHABETS['pt'])}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "pt"
    )


def test_edge_case_rows(spark, model):
    valid_rows = [(None, "qwzy uyq"), (4, "qwzy uyq"), (4, "qwzy uyq")]
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (3, "12 ½ ?! ́"), *valid_rows]
    )
    predictions_df = identify_languages(docs_df, model)
    assert count_values(predictions_df.filter("score = 0"), "doc_id", "lang_pred") == {
        (n, "und"): 1 for n in (1, 2, 3)
    }
    assert count_values(keep_languages(docs_df, model)) == count_values(
        make_documents_df(spark, valid_rows)
    )
    assert keep_languages(docs_df, model, ["es"]).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("word", "en")], ("en", 1))]
)
def test_empty_and_single_language_models(spark, rows, expected):
    model = train_language_model(make_labelled_df(spark, rows))
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), model).first()[1:]
        == expected
    )
    assert keep_languages(make_documents_df(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = jobs.read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        jobs.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    match_counts = count_values(held_out_df.selectExpr("lang = lang_pred"))
    assert match_counts[True] / match_counts.total() > 0.98
