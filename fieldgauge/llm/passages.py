"""Exact duplicate passage detection, independent of paragraph boundaries.

A window of words is a duplicate if it also occurs in an earlier document. Shuffling every window
would cost more than shuffling the text, so consecutive windows with the same minimum half-window
hash (the minimizer, or *anchor*) are grouped into one *span*. Equal windows have equal anchors. A
span whose anchor occurs once is unique, and a span that occurs whole in an earlier document is a
full duplicate. Only the few remaining spans, at passage boundaries, are compared window by window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    monotonically_increasing_id,
)

from fieldgauge.frames import join_skewed_aggregate
from fieldgauge.llm.collisions import find_duplicate_hash_entries
from fieldgauge.llm.documents import make_row_udf, with_min_document_key, join_texts
from fieldgauge.llm.hashing import (
    hash_lowercase_words,
    find_run_starts,
    mix_hash_bits,
    hash_windows,
)
from fieldgauge.workspace import ScratchSpace


def repeated_passages(texts: DataFrame, width: int, scratch: ScratchSpace) -> DataFrame:
    """Return word ranges covering every ``width``-word window that occurs in an earlier text.

    ``texts`` has ``key`` and ``text``; the result has ``key``, ``start`` and ``end`` (exclusive).
    """
    span_fields = ("anchor", "start", "windows", "content")
    spans_udf = make_row_udf(
        lambda text: _compute_anchored_spans(text, width),
        _build_array_schema(*span_fields),
    )
    row_id = monotonically_increasing_id().alias("row")
    doc_spans = scratch.store(
        texts.select(row_id, "key", spans_udf("text").alias("lists"))
    )
    colliding_spans = find_duplicate_hash_entries(doc_spans.select("row", "lists.*"))
    candidates = scratch.store(
        colliding_spans.join(doc_spans.select("row", "key"), "row").drop("row")
    )
    candidates = scratch.store(with_min_document_key(candidates, "content"))

    first_occurrences = candidates.filter("key = first")
    anchor_stats = first_occurrences.groupBy("anchor").agg(
        (F.min("key") != F.max("key")).alias("several")
    )
    boundary_spans = join_skewed_aggregate(
        first_occurrences, anchor_stats.filter("several"), "anchor", "semi"
    ).groupBy("key")
    ranges = boundary_spans.agg(collect_list(array("start", "windows")).alias("ranges"))
    hash_windows_udf = make_row_udf(
        lambda *args: _hash_windows_in_ranges(*args, width),
        _build_array_schema("start", "content"),
    )
    ranges_with_text = join_texts(ranges, texts, scratch)
    doc_windows = scratch.store(
        ranges_with_text.select(
            "key", hash_windows_udf("text", "ranges").alias("lists")
        )
    )

    full_duplicates = candidates.filter("key <> first").select(
        "key", "start", "windows"
    )
    duplicates = full_duplicates.unionByName(_find_duplicate_window_runs(doc_windows))
    return duplicates.selectExpr(
        "key", "start", f"start + windows + {width - 1} AS end"
    )


def _find_duplicate_window_runs(doc_windows: DataFrame) -> DataFrame:
    """Return each document's runs of candidate windows that are also an earlier one's candidates.

    Each distinct window is assigned to the first document containing it, so any window not assigned
    to a document is a duplicate there. The join has one row per document, which avoids skew from
    common windows.
    """
    windows = doc_windows.select("key", explode("lists.content").alias("content"))
    first_occurrences = windows.groupBy("content").agg(F.min("key").alias("key"))
    first_seen_hashes = first_occurrences.groupBy("key").agg(
        collect_list("content").alias("own")
    )
    runs = make_row_udf(_find_runs_excluding, _build_array_schema("start", "windows"))(
        "lists.start", "lists.content", "own"
    )
    duplicate_runs = doc_windows.join(first_seen_hashes, "key", "left").select(
        "key", runs.alias("lists")
    )
    return duplicate_runs.select("key", _explode_zipped_arrays("start", "windows"))


def _build_array_schema(*field_names: str) -> str:
    return ", ".join(f"{name} array<long>" for name in field_names)


def _explode_zipped_arrays(*field_names: str) -> Column:
    return inline(arrays_zip(*(col("lists")[name].alias(name) for name in field_names)))


def _compute_anchored_spans(text: bytes, width: int) -> tuple[np.ndarray, ...] | None:
    word_hashes = hash_lowercase_words(text)
    if len(word_hashes) < width:
        return None
    half_width = (width + 1) // 2
    anchors = hash_windows(word_hashes, half_width)
    covered_width = half_width
    while covered_width < width:
        step = min(covered_width - half_width + 1, width - covered_width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered_width = covered_width + step
    starts = find_run_starts(anchors)
    content_hashes = np.add.reduceat(
        mix_hash_bits(hash_windows(word_hashes, width)), starts
    )
    window_counts = np.append(starts[1:], len(anchors)) - starts
    return (
        anchors[starts].view(np.int64),
        starts,
        window_counts,
        content_hashes.view(np.int64),
    )


def _hash_windows_in_ranges(
    text: bytes, ranges: list[list[int]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate(
        [np.arange(start, start + count) for start, count in ranges]
    )
    return starts, hash_windows(hash_lowercase_words(text), width)[starts].view(
        np.int64
    )


def _find_runs_excluding(
    starts: list[int], contents: list[int], own: list[int] | None
) -> tuple[np.ndarray, np.ndarray]:
    duplicate_positions = np.sort(np.array(starts)[~np.isin(contents, own or [])])
    run_starts = find_run_starts(
        duplicate_positions - np.arange(len(duplicate_positions))
    )
    return duplicate_positions[run_starts], np.diff(
        run_starts, append=len(duplicate_positions)
    )
