"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from fieldgauge.functions.names import top_level_column
from fieldgauge.llm.documents import (
    fields,
    make_row_udf,
    text_bytes,
    values,
    with_derived_columns,
)
from fieldgauge.llm.hashing import find_run_starts
from fieldgauge.session import temporary_settings
from fieldgauge.workspace import ScratchSpace

UNDETERMINED = "und"

# Character n-grams of up to this length are hashed into 2 ** FEATURE_BITS features.
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16

# Sampled texts required for each additional centroid, to avoid overfitting to a single text.
TEXTS_PER_CENTROID = 20
KMEANS_ITERATIONS = 10

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids (one per column), their languages, and baseline cosines by length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_lengths: np.ndarray
    usual_cosines: np.ndarray

    def classify(self, text: bytes, tolerance: float) -> tuple[str, str, float, bool]:
        """Return the language, nearest language, cosine similarity and rejection flag."""
        features, weights = _compute_tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(features, axis=0)
        best_idx = int(cosines.argmax())
        nearest = self.languages[best_idx]
        cosine = min(float(cosines[best_idx]), 1.0)
        baseline_cosine = np.interp(
            len(features), self.usual_lengths, self.usual_cosines
        )
        rejected = bool(cosine <= tolerance * baseline_cosine)
        return UNDETERMINED if rejected else nearest, nearest, cosine, rejected


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    centroids_per_language: int = 4,
    texts_per_language: int = 1_000,
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter.

    Document frequencies are computed over all such rows. Each language is clustered in its own
    task, on at most ``texts_per_language`` distinct, untruncated texts sampled by hash. The model
    uses 256 KB per centroid. With no eligible rows, it classifies every text as undetermined.
    """
    training_df = labelled.filter(
        top_level_column(language).isNotNull() & top_level_column(text).rlike(r"\p{L}")
    ).select(
        top_level_column(language).cast("string").alias("language"),
        text_bytes(text).alias("text"),
    )
    idf = _compute_idf(training_df)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        return _cluster_language(texts, idf, centroids_per_language)

    with ScratchSpace(training_df.sparkSession, "language_sample") as scratch:
        clusters = (
            _sample_per_language(training_df, texts_per_language, scratch)
            .groupBy("language")
            .applyInArrow(
                fit_centroids,
                "language string, centroids binary, fits array<array<double>>",
            )
            .collect()
        )
    clusters.sort(key=lambda row: row.language)
    blocks = [
        np.frombuffer(row.centroids, np.float32).reshape(-1, len(idf))
        for row in clusters
    ]
    centroids = np.concatenate([np.empty((0, len(idf)), np.float32), *blocks])
    languages = [row.language for row, block in zip(clusters, blocks) for _ in block]
    fit_stats = np.array([stats for row in clusters for stats in row.fits]).reshape(
        -1, 2
    )
    return LanguageModel(
        idf, centroids.T.copy(), languages, *_compute_median_cosines(fit_stats)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", tolerance: float = 0.5
) -> DataFrame:
    """Add ``language``, ``nearest_language``, ``cosine`` (0 to 1) and ``rejected``; no shuffle.

    A text is rejected, with ``language`` set to ``und``, if its best cosine similarity is at most
    ``tolerance`` times that of a typical training text of the same length. A text that is null or
    has no letters is rejected with cosine 0, and its nearest language is also ``und``. Ties are
    broken by language sort order.
    """
    classify_udf = make_row_udf(
        lambda data: model.classify(data, tolerance),
        "language string, nearest_language string, cosine double, rejected boolean",
    )
    output_fields = fields("language", "nearest_language", "cosine", "rejected")
    return with_derived_columns(docs, classify_udf(text_bytes(text)), output_fields)


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Count hashed n-grams of the lowercased text, treating runs of non-letters as one space."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    if not is_letter.any():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    code_points = (code_points * is_letter)[keep_mask] + np.uint32(1)
    ngrams = [code_points * _HASH_MULTIPLIER]
    for prefix_length in range(1, MAX_NGRAM_LENGTH):
        prefixes = ngrams[-1][:-1]
        ngrams.append(
            ((prefixes ^ (prefixes >> 15)) + code_points[prefix_length:])
            * _HASH_MULTIPLIER
        )
    features = np.sort(np.concatenate(ngrams) >> (32 - FEATURE_BITS))
    starts = find_run_starts(features)
    return features[starts], np.diff(starts, append=len(features))


def _compute_tfidf_vector(
    text: bytes, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.sqrt(weights @ weights) or 1)


def _compute_idf(df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition counts; an extra feature holds the document count."""
    num_features = 2**FEATURE_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            counts[num_features] += batch.num_rows
            for text in values(batch["text"]):
                counts[_count_ngrams(text)[0]] += 1
        nonzero_features = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": nonzero_features, "texts": counts[nonzero_features]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    sums = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(num_features + 1)
    counts[sums["feature"].to_numpy()] = sums["texts"].to_numpy()
    return (
        1 + np.log((1 + counts[num_features]) / (1 + counts[:num_features]))
    ).astype(np.float32)


def _sample_per_language(
    df: DataFrame, sample_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Sample each language's distinct texts with the smallest hashes, shuffling no other text."""
    hashed = df.withColumn("draw", xxhash64("text"))
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    ranked = hashed.select("language", "draw").distinct().withColumn("place", rank)
    cutoffs = (
        ranked.filter(col("place") <= sample_size)
        .groupBy("language")
        .agg(F.max("draw"))
    )
    window_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(sample_size)
    }
    with temporary_settings(df.sparkSession, window_limit_conf):
        cutoffs = scratch.store(cutoffs.toDF("language", "last_draw"))
    sampled = hashed.join(cutoffs, "language").filter("draw <= last_draw")
    return sampled.select("language", "draw", "text").distinct()


def _cluster_language(texts: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    """Run spherical k-means; also return each text's feature count and best cosine similarity."""
    vectors = [
        _compute_tfidf_vector(text, idf)
        for text in values(texts.sort_by("draw")["text"])
    ]
    num_centroids = max(1, min(max_centroids, len(vectors) // TEXTS_PER_CENTROID))
    assignments = np.arange(len(vectors)) % num_centroids
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((num_centroids, len(idf)), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = sums / np.where(norms > 0, norms, 1)
        cosines = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
    fit_stats = np.column_stack(
        [[len(features) for features, _ in vectors], cosines.max(axis=1)]
    )
    return pa.table(
        {
            "language": texts["language"][:1],
            "centroids": [centroids[np.unique(assignments)].tobytes()],
            "fits": [fit_stats.tolist()],
        }
    )


def _compute_median_cosines(fit_stats: np.ndarray) -> np.ndarray:
    """Return the median length and cosine for each log2 length bucket.

    The baseline depends on length because short texts have low similarity to every centroid.
    """
    buckets = np.log2(fit_stats[:, 0] + 1).astype(int)
    medians = [
        np.median(fit_stats[buckets == bucket], axis=0) for bucket in np.unique(buckets)
    ]
    return np.array([(0, 0), *medians]).T
