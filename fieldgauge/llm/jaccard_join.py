"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles are ordered
by ascending frequency and split into three classes. A set of size ``s`` can have at most
``slack = s - ceil(threshold * s)`` tokens missing from any matching set. Rare tokens are indexed
individually, while tokens of class ``k`` are indexed only as ``k``-combinations within a subclass,
which unrelated texts rarely share. For no combination of ``n`` such tokens to match, ``n - k + 1``
must be missing, so the prefix is extended until matching none of its signatures would require more
than ``slack`` missing tokens. Two sets that meet the threshold therefore always share a signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, zeroifnull

from fieldgauge.frames import join_skewed_aggregate
from fieldgauge.functions.names import top_level_column, generate_unique_column_name
from fieldgauge.llm.documents import (
    iter_batch_rows,
    document_key,
    select_keyed_texts,
    make_row_udf,
    values,
    with_lookup_columns,
    join_texts,
)
from fieldgauge.llm.hashing import mix_hash_bits, build_shingle_set
from fieldgauge.llm.linking import (
    SUMMARY_FIELDS,
    to_exact_threshold,
    group_similar,
    summarize_token_set,
)
from fieldgauge.llm.memory import releasing_memory
from fieldgauge.workspace import ScratchSpace

# Tokens share counters, so a count is an upper bound. A token is rare only if that bound is at most
# RARE_COUNT, and in class 3 if it exceeds twice the median count by more than FREQUENT_EXCESS.
# This keeps signatures selective even when a large corpus has filled all counters.
RARE_COUNT = 16
FREQUENT_EXCESS = 256

COUNT_BITS = 22

# Number of slices the counter array is split into for aggregation.
_NUM_COUNTER_SLICES = 64


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    count_bits: int = COUNT_BITS,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    Each document is represented by its distinct shingles after ASCII lowercasing; a text shorter
    than ``shingle_words`` produces one shingle. Two documents are connected if their Jaccard
    similarity is at least ``threshold``. A text without words forms a singleton component. Null ids
    are ignored when choosing the component id. Shingles are compared by 64-bit hashes.

    Tokens are ordered by document frequency over the whole corpus, hashed into ``2 ** count_bits``
    four-byte counters, which are broadcast. More counters reduce the number of candidates but never
    change the result.
    """
    texts = select_keyed_texts(docs, id_column, text)
    components = _find_components(
        texts, to_exact_threshold(threshold), shingle_words, count_bits
    )

    def derive_columns(component: Column) -> dict[str, Column]:
        return {
            "n_shingles": zeroifnull(component["size"]),
            "component_id": coalesce(
                component["first"]["id"], top_level_column(id_column)
            ),
        }

    return with_lookup_columns(
        docs, document_key(id_column, text), components, derive_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    count_bits: int = COUNT_BITS,
) -> DataFrame:
    """Keep one row with the smallest id per component; see :func:`jaccard_components`."""
    texts = select_keyed_texts(docs, id_column, text)
    components = _find_components(
        texts, to_exact_threshold(threshold), shingle_words, count_bits
    )
    join_key = generate_unique_column_name(docs, "key")
    duplicate_keys = components.filter("key <> first").select(
        col("key").alias(join_key)
    )
    keyed_docs = docs.withColumn(
        join_key, document_key(id_column, text)
    ).dropDuplicates([join_key])
    return keyed_docs.join(duplicate_keys, join_key, "anti").drop(join_key)


def compute_prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a set's prefix signatures, given its tokens in global order and their classes.

    Larger sets use more subclasses, keeping the number of combinations proportional to the prefix
    length. Two sets are matched using the subclasses at the smaller set's level, which is its size
    rounded down to a power of two.
    """
    min_overlap = math.ceil(threshold * len(tokens))
    slack = len(tokens) - min_overlap
    signatures = [tokens[:0]]
    for level in range(max(min_overlap.bit_length() - 1, 0), len(tokens).bit_length()):
        signatures.append(
            _compute_level_signatures(tokens, classes, slack, 2**level, threshold)
            + level
        )
    return np.concatenate(signatures)


def _compute_level_signatures(
    tokens: np.ndarray,
    classes: np.ndarray,
    slack: int,
    least_size: int,
    threshold: Fraction,
) -> np.ndarray:
    if classes[slack] == 1:
        return tokens[: slack + 1]
    subclass_counts = _compute_subclass_counts(
        least_size, *threshold.as_integer_ratio()
    )
    if not all(subclass_counts):
        return tokens[: slack + 1]
    # Upper bound on the prefix length, allowing for every token that completes no combination.
    max_prefix_length = slack + 1 + subclass_counts[1] + 2 * subclass_counts[2]
    tokens = tokens[:max_prefix_length]
    classes = classes[:max_prefix_length]
    num_to_choose = classes - 1
    subclass_ids = (
        classes * least_size
        + tokens.view(np.int64) % np.array(subclass_counts)[num_to_choose]
    )
    order = subclass_ids.argsort(kind="stable")
    subclass_ids = subclass_ids[order]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(tokens)) - subclass_ids.searchsorted(subclass_ids)
    prefix_idx = order[order <= (ranks >= num_to_choose).nonzero()[0][slack]]
    return _hash_combinations(
        tokens[prefix_idx], num_to_choose[prefix_idx], ranks[prefix_idx]
    )


@cache
def _compute_subclass_counts(
    least_size: int, numerator: int, denominator: int
) -> tuple[int, int, int]:
    """Return each class's subclass count at a level, for threshold ``numerator / denominator``."""
    # The first tokens of a subclass, one in class 2 and two in class 3, complete no combination.
    # Each class gets half of the extra prefix tokens that the level's smallest set can accommodate.
    threshold = Fraction(numerator, denominator)
    token_budget = math.ceil(threshold * least_size) - 1
    target_count = math.ceil(2 * (1 - threshold) * least_size)
    return 1, min(token_budget // 2, target_count), min(token_budget // 4, target_count)


def _hash_combinations(
    tokens: np.ndarray, num_to_choose: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Hash each token with every combination of ``num_to_choose`` predecessors in its subclass.

    ``ranks`` holds each token's zero-based rank within its subclass. Tokens must be sorted by
    subclass, so that a token's predecessors come immediately before it.
    """
    indices = np.arange(len(tokens))
    hashes = tokens
    completed_hashes = []
    for num_chosen in range(num_to_choose[-1]):
        is_complete = num_to_choose[indices] == num_chosen
        completed_hashes.append(hashes[is_complete])
        num_choices = np.where(is_complete, 0, ranks[indices])
        indices = (indices - num_choices.cumsum()).repeat(num_choices)
        indices += np.arange(len(indices))
        hashes = mix_hash_bits(hashes).repeat(num_choices) + tokens[indices]
    return np.concatenate([*completed_hashes, hashes])


def _find_components(
    texts: DataFrame, threshold: Fraction, width: int, count_bits: int
) -> DataFrame:
    """Return ``key``, ``size`` and the component's ``first`` key for each text that has words."""
    slices = _count_document_frequencies(texts, width, count_bits)
    median_count = int(np.median(_decompress_counters(slices[0])))
    class_limits = np.array([RARE_COUNT, 2 * median_count + FREQUENT_EXCESS])
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(slices)
    task_cache = {}

    def summarize_text(text: bytes) -> tuple:
        if not task_cache:
            task_cache["counts"] = np.concatenate(
                list(map(_decompress_counters, broadcast_counts.value))
            )
        tokens = build_shingle_set(text, width)
        doc_freqs = task_cache["counts"].take(_get_counter_indices(tokens, count_bits))
        order = doc_freqs.argsort(kind="stable")
        classes = class_limits.searchsorted(doc_freqs[order]) + 1
        return summarize_token_set(
            tokens, compute_prefix_signatures(tokens[order], classes, threshold)
        )

    def add_tokens(candidates: DataFrame) -> DataFrame:
        shingle_udf = make_row_udf(
            lambda text: build_shingle_set(text, width).tobytes(), "binary"
        )
        return (
            join_texts(candidates, texts, scratch)
            .withColumn("tokens", shingle_udf("text"))
            .drop("text")
        )

    summary = make_row_udf(summarize_text, f"struct<{SUMMARY_FIELDS}>")("text")
    summaries = texts.select("key", summary.alias("summary")).select("key", "summary.*")
    with ScratchSpace(texts.sparkSession, "jaccard") as scratch:
        grouped = group_similar(summaries, add_tokens, threshold, scratch)
        broadcast_counts.unpersist()
        grouped = scratch.store(grouped.filter("size > 0").distinct())
        min_key = F.min(struct(isnull("key.id"), "key")).key
        representatives = grouped.groupBy("group").agg(min_key.alias("first"))
        return scratch.keep(
            join_skewed_aggregate(grouped, representatives, "group").drop("group")
        )


def _get_counter_indices(tokens: np.ndarray, count_bits: int) -> np.ndarray:
    return (tokens >> (64 - count_bits)).view(np.int64)


def _count_document_frequencies(
    texts: DataFrame, width: int, count_bits: int
) -> list[bytes]:
    """Count shingle document frequencies in hashed counters and return the compressed slices."""
    schema = "slice long, counts binary"

    @releasing_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**count_bits, np.uint32)
        for batch in batches:
            for text in values(batch["text"]):
                counts[
                    _get_counter_indices(build_shingle_set(text, width), count_bits)
                ] += 1
        yield _compress_counters(
            dict(enumerate(np.array_split(counts, _NUM_COUNTER_SLICES)))
        )

    @releasing_memory
    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for slice_id, counts in iter_batch_rows(batches):
            sums[slice_id] = sums.get(slice_id, np.uint64(0)) + _decompress_counters(
                counts
            )
        yield _compress_counters(
            {slice_id: counts.clip(max=2**32 - 1) for slice_id, counts in sums.items()}
        )

    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    sums = (
        partial_counts.repartition("slice").mapInArrow(merge_counts, schema).collect()
    )
    return [counts for _, counts in sorted(sums)] or [
        zstandard.compress(bytes(4 << count_bits))
    ]


def _compress_counters(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Compress counters in byte-plane order, since all but the lowest plane are mostly zeros."""
    planes = (
        counters.astype(np.uint32).view(np.uint8).reshape(-1, 4).T
        for counters in slices.values()
    )
    counts = [zstandard.compress(plane.tobytes(), 1) for plane in planes]
    return pa.record_batch(
        {
            "slice": pa.array(list(slices), pa.int64()),
            "counts": pa.array(counts, pa.binary()),
        }
    )


def _decompress_counters(counts: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(counts), np.uint8).reshape(4, -1)
    return planes.T.copy().view(np.uint32).ravel()
