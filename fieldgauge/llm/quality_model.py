"""Text quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a
convolution, max pooling and a hidden layer to produce a logit. The text's probability is the
sigmoid of the mean chunk logit, so a single outlier line cannot dominate a long document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from fieldgauge.functions.names import top_level_column
from fieldgauge.llm.documents import make_row_udf, text_bytes, with_derived_columns

CHUNK_BYTES = 192
CHUNK_OVERLAP = 8
FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 16

# Weight decay keeps the filters from overfitting to the words of a small labelled set.
FILTER_WEIGHT_DECAY = 1.0

# Number of chunks per forward pass, which bounds memory usage for very long texts.
BATCH_CHUNKS = 64

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


class QualityModel(NamedTuple):
    """Network weights. ``filters[offset, byte]`` is that byte's contribution to each filter."""

    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability that a text is high quality."""
        chunks = _split_into_chunks(text)
        logit_sum = sum(
            float(self._forward(chunks[start : start + BATCH_CHUNKS])[-1].sum())
            for start in range(0, len(chunks), BATCH_CHUNKS)
        )
        return float(_sigmoid(logit_sum / len(chunks)))

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Return the gradient of the chunks' mean log loss, shaped like the weights."""
        feature_maps, pooled, activations, logits = self._forward(chunks)
        grad_logits = (_sigmoid(logits) - labels) / len(chunks)
        grad_preactivations = np.outer(grad_logits, self.output) * (
            1 - activations * activations
        )
        grad_maxima = grad_preactivations @ self.hidden[:NUM_FILTERS].T
        grad_filters = np.zeros_like(self.filters)
        max_positions = feature_maps.argmax(axis=0)
        for offset in range(FILTER_WIDTH):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_filters[offset], (input_bytes, np.arange(NUM_FILTERS)), grad_maxima
            )
        return QualityModel(
            grad_filters,
            pooled.T @ grad_preactivations,
            grad_logits @ activations,
            grad_logits.sum(),
        )

    def _forward(self, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
        bytes_by_position = chunks.T.astype(np.intp, order="C")
        num_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(bytes_by_position[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                bytes_by_position[offset:][:num_positions], axis=0
            )
        # Max pooling discards repetition and length, so the hidden layer also receives how often
        # the maxima occur, the chunk's padding fraction, and a constant bias input.
        maxima = feature_maps.max(axis=0)
        maxima_counts = (
            (feature_maps == maxima).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
        pooled = np.ones((len(chunks), NUM_FILTERS + 3), feature_maps.dtype)
        pooled[:, :NUM_FILTERS] = maxima
        pooled[:, NUM_FILTERS] = (
            np.log2(maxima_counts, dtype=feature_maps.dtype).sum(axis=1) / NUM_FILTERS
        )
        pooled[:, NUM_FILTERS + 1] = (chunks == _PADDING_BYTE).sum(axis=1) / CHUNK_BYTES
        activations = np.tanh(pooled @ self.hidden)
        return feature_maps, pooled, activations, activations @ self.output + self.bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_rows: int = 8_000,
    chunks_per_row: int = 8,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Fit the network on at most ``sample_rows`` labelled documents, sampled by id hash.

    Each document contributes at most ``chunks_per_row`` evenly spaced chunks, so the defaults
    collect at most 13 MB to the driver. Labels are 1 for high quality and 0 for low quality. Rows
    with a null id or label are dropped, and multiple labels for the same id are averaged. If there
    are no labelled documents, the model predicts 0.5 for every text.
    """
    doc_ids = docs.select(top_level_column(id_column).alias("id"))
    sampled_labels = (
        labels.groupBy(top_level_column(id_column).alias("id"))
        .agg(avg(top_level_column(label).cast("double")).alias("label"))
        .dropna()
        .join(doc_ids, "id", "semi")
        .orderBy(xxhash64("id"), "id")
        .limit(sample_rows)
    )
    sample_chunks_udf = make_row_udf(
        lambda data: _sample_chunks_evenly(data, chunks_per_row), "binary"
    )
    sample = (
        docs.select(
            top_level_column(id_column).alias("id"), text_bytes(text).alias("text")
        )
        .join(broadcast(sampled_labels), "id")
        .select("id", "label", sample_chunks_udf("text").alias("chunks"))
        .distinct()
        .orderBy(xxhash64("id"), "id", "chunks")
        .limit(sample_rows)
        .toArrow()
    )
    byte_arrays = [
        np.frombuffer(data.as_buffer(), np.uint8) for data in sample["chunks"]
    ]
    doc_chunks = [data.reshape(-1, CHUNK_BYTES) for data in byte_arrays]
    return _train(
        doc_chunks, sample["label"].to_numpy().astype(np.float32), steps, seed
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, without a shuffle.

    A null or empty text is scored as one chunk of padding.
    """
    score_udf = make_row_udf(model.probability, "double")
    return with_derived_columns(
        docs, score_udf(text_bytes(text)), lambda score: {"score": score}
    )


def _split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks, one per row, aligning the last with the text's end."""
    padded = text.ljust(CHUNK_BYTES, bytes([_PADDING_BYTE]))
    last_start = len(padded) - CHUNK_BYTES
    starts = [*range(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start]
    joined = b"".join([padded[start : start + CHUNK_BYTES] for start in starts])
    return np.frombuffer(joined, np.uint8).reshape(-1, CHUNK_BYTES)


def _sample_chunks_evenly(text: bytes, max_chunks: int) -> bytes:
    chunks = _split_into_chunks(text)
    return chunks[
        np.linspace(0, len(chunks) - 1, min(max_chunks, len(chunks))).astype(int)
    ].tobytes()


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _train(
    doc_chunks: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> QualityModel:
    """Train with Adam on random chunks of random documents; chunks inherit the document's label."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        rng.normal(0, 0.1, (FILTER_WIDTH, 256, NUM_FILTERS)).astype(np.float32),
        rng.normal(0, 0.3, (NUM_FILTERS + 3, HIDDEN_UNITS)).astype(np.float32),
        np.zeros(HIDDEN_UNITS, np.float32),
        np.zeros(1, np.float32),
    )
    model.filters[:, _PADDING_BYTE] = -1
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1) if doc_chunks else ():
        doc_indices = rng.integers(len(doc_chunks), size=BATCH_CHUNKS)
        chunk_indices = rng.integers([len(doc_chunks[i]) for i in doc_indices])
        batch = np.stack([doc_chunks[i][j] for i, j in zip(doc_indices, chunk_indices)])
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model,
            model.gradients(batch, labels[doc_indices]),
            first_moments,
            second_moments,
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        model.filters[:, :_PADDING_BYTE] *= 1 - learning_rate * FILTER_WEIGHT_DECAY
    return model
