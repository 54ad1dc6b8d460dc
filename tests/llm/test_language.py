"""Tests for hierarchical language identification."""

import random

import pytest
from pyspark.sql.functions import col, length

from leadlight.llm.language import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from leadlight.llm.queries import document_languages
from tests.llm.corpora import documents, read_table_rows, generate_words
from tests.support import assert_same_rows, create_df

# Synthetic languages: alphabets within a language family differ by one letter.
ALPHABETS = {
    "da": "aeknrstø",
    "sv": "aeknrstö",
    "nb": "aeknrstå",
    "es": "ilmopuñ",
    "pt": "ilmopuã",
    "xx": "бгджзл",
}


def generate_text(language: str, seed: int, n_words: int = 30) -> str:
    return " ".join(generate_words(random.Random(seed), n_words, ALPHABETS[language]))


def labelled(spark, rows):
    return create_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (language, generate_text(language, seed))
        for language in ALPHABETS
        for seed in range(40)
    ]
    return labelled(
        spark, [*rows, (None, "no label"), ("zz", None), ("zz", "123"), *rows[:5]]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, sample_size=150)


def test_fits_one_classifier_per_family_and_related_language_pair(model):
    families = {("germanic", None), ("romance", None), ("xx", None)}
    pairs = {("da", "nb"), ("da", "sv"), ("nb", "sv"), ("es", "pt")}
    assert set(model.machines) == families | pairs
    for language in ALPHABETS:
        assert {
            model.predict(generate_text(language, seed))[0] for seed in range(100, 120)
        } == {language}


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = fit_language_model(training.repartition(5), sample_size=150)
    assert all(
        (refitted_model.machines[name] == weights).all()
        for name, weights in model.machines.items()
    )


def test_identification_and_filtering_handle_edge_case_rows(spark, model):
    mixed_language_text = (
        generate_text("es", 1, 2000) + " " + generate_text("sv", 2, 200_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ ?!"),
        (None, generate_text("pt", 500).upper()),
        (4, mixed_language_text),
    ]
    docs_df = documents(spark, [*rows, (1, generate_text("da", 501))])
    predictions_df = identify_languages(docs_df, model)
    assert_same_rows(
        predictions_df.select(
            "document.doc_id", "lang_pred", col("score").between(0.5, 1)
        ),
        [
            *((doc_id, UNDETERMINED, False) for doc_id in (1, 2, 3)),
            (None, "pt", True),
            (4, "sv", True),
            (1, "da", True),
        ],
    )
    assert_same_rows(
        filter_by_language(docs_df, model), docs_df.filter(length("text") > 10)
    )
    assert_same_rows(
        filter_by_language(docs_df, model, languages=["sv"]).select("doc_id"), [(4,)]
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_handles_single_language_and_empty_training_sets(spark):
    assert fit_language_model(labelled(spark, [("en", "one")])).predict("two") == (
        "en",
        1.0,
    )
    empty_model = fit_language_model(labelled(spark, []))
    assert empty_model.predict("text") == (UNDETERMINED, 0.0)
    assert (
        filter_by_language(
            documents(spark, [(1, "text"), (2, "?"), (3, None)]), empty_model
        ).count()
        == 1
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = document_languages(spark, sample_dir).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(true_labels) < 0.3
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
