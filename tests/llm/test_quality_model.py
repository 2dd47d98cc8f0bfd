"""Tests for the byte-level quality classifier: gradients, held-out accuracy and edge cases."""

import numpy as np
import pytest

from fieldgauge.llm import quality_model as network
from fieldgauge.llm import queries
from fieldgauge.llm.quality_model import QualityModel, fit_quality_model, score_quality
from fieldgauge.plans.warehouse import read_table
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_and_check_passthrough,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, count):
    """Generate deliberately corrupted text to simulate a low-quality document."""
    return prose(seed, count).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(frame):
    docs = [
        (doc_id, (prose if doc_id % 2 else junk)(doc_id, 80)) for doc_id in range(40)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(42)]
    return fit_quality_model(
        with_conflicting_columns(
            frame(
                TEXT_SCHEMA,
                [*docs, docs[0], (40, None), (None, "no id"), (43, "no label")],
            )
        ),
        frame(LABEL_SCHEMA, [*labels, labels[0], (None, 1), (43, None)]),
        steps=60,
    )


def test_predicts_labels_of_held_out_documents(spark, data_dir):
    scores = queries.score_documents(spark, data_dir).filter("held_out")
    rows = scores.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        predictions = [row.predicted for row in rows if row.quality == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    weights = QualityModel(*(rng.normal(0, 0.2, param.shape) for param in model))
    chunks = rng.integers(256, size=(3, network.CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([0.0, 1.0, 1.0])

    def compute_loss(candidate):
        probabilities = np.array(
            [candidate.probability(chunk.tobytes()) for chunk in chunks]
        )
        return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()

    for name, gradient in weights.gradients(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, getattr(weights, name).shape)
        perturbed = weights._replace(**{name: getattr(weights, name) + step})
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_score_uses_full_text(model):
    clean_prefix = prose("start", 20_000)
    assert model.probability(f"{clean_prefix} {junk('end', 10)}".encode()) > 0.9
    assert model.probability(f"{clean_prefix} {junk('end', 100_000)}".encode()) < 0.1


def test_edge_case_rows_are_scored(frame, model):
    texts = [None, "", "a", "😀" * 1000, prose(1, 50), prose(1, 50)]
    docs = with_conflicting_columns(
        frame(TEXT_SCHEMA, [(None, text) for text in texts])
    )
    scores = [
        row.score for row in collect_and_check_passthrough(score_quality(docs, model))
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[4] == scores[5] > 0.9


def test_empty_tables(frame):
    empty_df = frame(TEXT_SCHEMA, [])
    untrained_model = fit_quality_model(empty_df, frame(LABEL_SCHEMA, []))
    assert untrained_model.probability(b"any text") == 0.5
    assert score_quality(empty_df, untrained_model).collect() == []
