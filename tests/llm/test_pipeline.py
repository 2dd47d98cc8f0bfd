"""Tests for each corpus pipeline stage, using synthetic documents with injected defects."""

from collections import Counter

import pytest

import corpus_pipeline
from fieldgauge.workspace import materialize
from tests.llm.corpus import replace_words, prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"

SHARED_PASSAGE = prose("passage", 55)
CLEAN_TEXTS = {doc_id: prose(doc_id, 120) for doc_id in range(40)} | {
    40: prose("long", 30_000)
}
# Deliberately corrupted to simulate low-quality documents.
LOW_QUALITY_TEXTS = {
    doc_id: prose(doc_id, 120).replace(" ", "### ") for doc_id in range(100, 120)
}
DUPLICATE_TEXTS = {200: CLEAN_TEXTS[1], 201: replace_words(CLEAN_TEXTS[2], 0, 1)}
SHARED_PASSAGE_TEXTS = {
    doc_id: f"{prose(doc_id, 60)} {SHARED_PASSAGE} {prose(-doc_id, 60)}"
    for doc_id in (300, 301)
}
EDGE_CASE_TEXTS = {400: None, 401: "", None: prose("no id", 120)}


def write_tables(frame, corpus_dir, texts):
    rows = [
        (
            doc_id,
            text,
            None,
            ("a", "b", None)[len(text or "") % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id not in LOW_QUALITY_TEXTS)) for doc_id, _ in texts]
    frame(DOCUMENT_SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    frame(LABEL_SCHEMA, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return frame(DOCUMENT_SCHEMA, rows)


@pytest.fixture(scope="module")
def results(spark, frame, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        *(
            CLEAN_TEXTS
            | LOW_QUALITY_TEXTS
            | DUPLICATE_TEXTS
            | SHARED_PASSAGE_TEXTS
            | EDGE_CASE_TEXTS
        ).items(),
        (3, CLEAN_TEXTS[3]),
    ]
    docs = write_tables(frame, corpus_dir, texts)
    outputs = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(
            stage(spark, with_conflicting_columns(docs), corpus_dir), name
        )
        outputs[name] = docs.collect()
    return outputs


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_quality_classifier_drops_only_low_quality_documents(results):
    assert ids(results["quality_classifier"]) == Counter(
        [*CLEAN_TEXTS, *DUPLICATE_TEXTS, *SHARED_PASSAGE_TEXTS, *EDGE_CASE_TEXTS, 3]
    )


def test_jaccard_join_keeps_one_document_per_component(results):
    assert ids(results["ngram_jaccard_join"]) == Counter(
        [*CLEAN_TEXTS, *SHARED_PASSAGE_TEXTS, *EDGE_CASE_TEXTS]
    )


def test_substring_dedup_removes_only_second_occurrence(results):
    deduplicated_texts = {301: f"{prose(301, 60)} {prose(-301, 60)}"}
    rows = results["substring_dedup"]
    assert {
        row.doc_id: row.text for row in rows
    } == CLEAN_TEXTS | SHARED_PASSAGE_TEXTS | EDGE_CASE_TEXTS | deduplicated_texts
    assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_mixing_repeats_documents_and_every_row_is_tokenized(results):
    assert set(results["source_mixing"]) <= set(results["substring_dedup"])
    assert max(ids(results["source_mixing"]).values()) == 2
    assert ids(results["byte_level_bpe"]) == ids(results["source_mixing"])
    assert all(row.round_trips and row.token_ids for row in results["byte_level_bpe"])


def test_pipeline_handles_empty_tables(spark, frame, tmp_path):
    write_tables(frame, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
