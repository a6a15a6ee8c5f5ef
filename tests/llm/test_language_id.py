"""Test language identification accuracy on held-out texts."""

import pytest

from feedback_lake.errors import TrainingInputError
from feedback_lake.llm import queries
from feedback_lake.llm.language_id import identify_languages, learn_dictionaries
from tests.comparison import collect_rows, collect_values
from tests.llm.documents import (
    SYLLABLES,
    document,
    make_documents_df,
    make_documents,
    generate_text,
)

LABELLED_DOCS = [
    document(n, generate_text(n, 80, lang), lang)
    for lang in SYLLABLES
    for n in range(60)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_docs = [document(1, "12", "xx"), document(2, "x", None)]
    return learn_dictionaries(make_documents_df(spark, LABELLED_DOCS + invalid_docs))


def predict_languages(spark, texts, dictionaries, **options):
    docs_df = make_documents_df(spark, make_documents(texts))
    return collect_rows(identify_languages(docs_df, dictionaries, **options), "doc_id")


def test_identifies_unseen_texts_regardless_of_case(spark, dictionaries):
    assert set(dictionaries) == set(SYLLABLES)
    texts = [
        generate_text("new", 30, lang).upper().replace(" ", "!! ") for lang in SYLLABLES
    ]
    assert [
        row["language"] for row in predict_languages(spark, texts, dictionaries)
    ] == list(SYLLABLES)


def test_scores_full_text_and_rejects_even_language_mix(spark, dictionaries):
    texts = [
        f"{generate_text('a', 3000, 'en')} {generate_text('b', n_words, 'fr')}"
        for n_words in (20_000, 2500)
    ]
    mostly_french, even_mix = predict_languages(
        spark, texts, dictionaries, min_margin=0.05
    )
    assert (mostly_french["language"], even_mix["language"]) == ("fr", "und")
    assert even_mix["best_language"] in ("en", "fr")


def test_tie_is_undetermined_but_reports_best_language(spark, dictionaries):
    rows = predict_languages(spark, ["ß", "ç"], dictionaries)
    assert [row["language"] for row in rows] == ["und", "und"]
    assert [row["best_language"] for row in rows] == ["de", "fr"]


def test_language_is_undetermined_without_letters_or_dictionaries(spark, dictionaries):
    rows = predict_languages(
        spark, [None, "", "12 ½ 👍"], dictionaries
    ) + predict_languages(spark, ["words"], {})
    assert {(row["best_language"], row["confidence"]) for row in rows} == {("und", 0.0)}


def test_dictionaries_are_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        learn_dictionaries(make_documents_df(spark, LABELLED_DOCS, n), 3, 900)
        for n in (1, 5)
    )
    assert single_partition == multi_partition and set(
        map(len, single_partition.values())
    ) == {900}
    with pytest.raises(TrainingInputError):
        learn_dictionaries(make_documents_df(spark, LABELLED_DOCS), max_languages=3)


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    pairs = collect_values(
        predictions_df.join(queries.read(spark, data_dir), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        sum(label == prediction for label, prediction in pairs) >= 0.98 * len(pairs) > 0
    )
