"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import pytest

from fieldgauge.llm import queries
from fieldgauge.llm.language_id import fit_language_model, identify_languages
from fieldgauge.plans.warehouse import read_table
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return read_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents, texts_per_language=90)


def test_predicts_language_of_held_out_documents(spark, data_dir, documents):
    predictions = queries.detect_document_languages(spark, data_dir).filter("held_out")
    rows = predictions.join(documents, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 100
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
    assert all(0 < row.score <= 1 for row in rows)


def test_each_language_has_multiple_centroids(model):
    assert all(
        model.languages.count(language) > 1 for language in ("de", "en", "es", "fr")
    )


def test_edge_case_texts_and_unseen_language(frame, documents, model):
    german_text = documents.filter("lang = 'de' AND n_chars > 2000").first().text
    russian_text = "Это короткий текст на языке, которого модель никогда не видела"
    texts = [
        None,
        "",
        "12 !? _",
        russian_text,
        german_text * 200,
        german_text,
        german_text,
    ]
    docs = with_conflicting_columns(
        frame(TEXT_SCHEMA, [(None, text) for text in texts])
    )
    result = identify_languages(docs, model)
    rows = collect_and_check_passthrough(result)
    assert [row.language for row in rows] == ["und"] * 4 + ["de"] * 3
    assert [(row.nearest_language, row.cosine) for row in rows[:3]] == [
        ("und", 0.0)
    ] * 3
    assert rows[3].rejected and rows[3].nearest_language in model.languages
    assert "Exchange" not in get_executed_plan(result)


def test_ties_resolve_to_first_language_and_null_labels_are_ignored(frame):
    rows = [
        ("same", "b"),
        ("same", "a"),
        ("same", "a"),
        ("same", None),
        (None, "0"),
        ("7", "1"),
    ]
    labelled = frame(LABELLED_TEXT_SCHEMA, rows)
    result = identify_languages(labelled.limit(1), fit_language_model(labelled))
    assert collect_sorted_rows(result.select("language")) == [("a",)]


def test_empty_tables(frame):
    empty_df = frame(LABELLED_TEXT_SCHEMA, [])
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).count() == 0
    assert (
        identify_languages(frame("text string", ["word"]), untrained_model)
        .first()
        .language
        == "und"
    )
