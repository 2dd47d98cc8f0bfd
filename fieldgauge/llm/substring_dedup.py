"""Cross-document deduplication of paragraphs and passages, keeping the earliest document's copy.

Candidate paragraph pairs are found with MinHash LSH, verified by exact Jaccard similarity and
clustered into connected components. This finds near-duplicates, but misses passages quoted inside a
longer paragraph or spread over short ones, which :mod:`fieldgauge.llm.passages` handles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    struct,
    when,
)

from fieldgauge.frames import evaluate_once
from fieldgauge.functions.names import top_level_column
from fieldgauge.llm.documents import (
    document_key,
    select_keyed_texts,
    might_contain_key,
    make_row_udf,
    text_bytes,
    with_derived_columns,
    with_lookup_columns,
    with_min_document_key,
    join_texts,
)
from fieldgauge.llm.hashing import MinHashBanding, build_shingle_set
from fieldgauge.llm.linking import (
    SUMMARY_FIELDS,
    to_exact_threshold,
    group_similar,
    summarize_token_set,
)
from fieldgauge.llm.passages import repeated_passages
from fieldgauge.workspace import ScratchSpace

BAND_ROWS = 3


def remove_repeated_text(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``clean_text``, the ``removed`` spans (``first_word``, ``n_words``), ``n_removed_words``.

    Documents are ordered by id, nulls first, and words are compared after ASCII lowercasing.

    * A paragraph (a line of at least ``min_words`` words) is removed if a chain of pairs with
      similarity of at least ``threshold`` connects it to one in an earlier document. A pair exactly
      at the threshold is found with probability ``recall``; more similar pairs have higher recall.
    * Any ``min_words`` consecutive words are removed if they occur in an earlier document.

    The first document is therefore kept in full, as are shorter and within-document duplicates.
    Texts with nothing to remove, including nulls, are unchanged; fully removed texts become empty.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_keyed_texts(docs, id_column, text)
    banding = MinHashBanding(threshold, recall, BAND_ROWS)
    with ScratchSpace(docs.sparkSession, "repeats") as result_scratch:
        with ScratchSpace(docs.sparkSession, "paragraphs") as scratch:
            duplicate_paragraphs = _find_duplicate_paragraphs(
                texts, min_words, shingle_words, threshold, banding, scratch
            )
            paragraph_spans = result_scratch.store(duplicate_paragraphs)
        spans = paragraph_spans.unionByName(
            repeated_passages(texts, min_words, result_scratch)
        )
        removals = spans.groupBy("key").agg(
            collect_set(array("start", "end")).alias("at")
        )
        removals = result_scratch.keep(removals)

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_removed_words = aggregate(
            result.removed.n_words, lit(0).cast("long"), lambda acc, x: acc + x
        )
        return {
            "clean_text": coalesce(result.text.cast("string"), top_level_column(text)),
            "removed": result.removed,
            "n_removed_words": n_removed_words,
        }

    # Most documents have nothing to remove, so they bypass the join to avoid its shuffle.
    key = document_key(id_column, text)
    may_have_removals = might_contain_key(key, removals, removals.count())
    docs_with_spans = with_lookup_columns(
        docs.filter(may_have_removals),
        key,
        removals,
        lambda removal: {"removed": removal.at},
    )
    docs_with_spans = docs_with_spans.union(
        docs.filter(~may_have_removals).withColumn("removed", lit(None))
    )
    remove_spans_udf = make_row_udf(
        _remove_spans,
        "text binary, removed array<struct<first_word:long, n_words:long>>",
    )
    affected_text = when(col("removed").isNotNull(), text_bytes(text))
    return with_derived_columns(
        docs_with_spans,
        remove_spans_udf(affected_text, "removed"),
        build_output_columns,
    )


def _find_duplicate_paragraphs(
    texts: DataFrame,
    min_words: int,
    shingle_words: int,
    threshold: float,
    banding: MinHashBanding,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return word ranges of paragraphs whose connected component occurs in an earlier document."""

    def summarize_paragraphs(text: bytes) -> Iterator[tuple]:
        end = 0
        for line_number, line in enumerate(text.split(b"\n")):
            start, end = end, end + len(line.split())
            if end - start >= min_words:
                shingles = build_shingle_set(line, shingle_words)
                yield line_number, start, end, *summarize_token_set(
                    shingles, banding.keys(shingles)
                )

    def build_line_shingles(text: bytes, line_numbers: list[int]) -> list[bytes]:
        lines = text.split(b"\n")
        return [
            build_shingle_set(lines[line_number], shingle_words).tobytes()
            for line_number in line_numbers
        ]

    def add_tokens(candidates: DataFrame) -> DataFrame:
        paragraphs_by_doc = candidates.groupBy("key").agg(
            collect_list(struct("*")).alias("paragraph")
        )
        shingle_sets = make_row_udf(build_line_shingles, "array<binary>")(
            "text", "paragraph.line"
        )
        with_tokens = join_texts(paragraphs_by_doc, texts, scratch).withColumn(
            "tokens", evaluate_once(shingle_sets)
        )
        exploded = with_tokens.select(inline(arrays_zip("paragraph", "tokens")))
        return exploded.select("paragraph.*", "tokens")

    summarize_udf = make_row_udf(
        lambda text: list(summarize_paragraphs(text)),
        f"array<struct<line:long, start:long, end:long, {SUMMARY_FIELDS}>>",
    )
    paragraphs = texts.select("key", inline(summarize_udf("text")))
    components = scratch.store(
        group_similar(paragraphs, add_tokens, to_exact_threshold(threshold), scratch)
    )
    return (
        with_min_document_key(components, "group")
        .filter("key <> first")
        .select("key", "start", "end")
    )


def _remove_spans(
    text: bytes | None, spans: list[list[int]] | None
) -> tuple[bytes | None, list[tuple]]:
    """Remove word spans, keeping one adjacent separator per interior span, preferably a newline."""
    if text is None:
        return None, []
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    # gaps[i] is the byte range of the whitespace before word i; the last is trailing whitespace.
    gaps = np.concatenate(
        [[0], (is_space[1:] != is_space[:-1]).nonzero()[0], [len(text)]]
    ).reshape(-1, 2)
    merged = _merge_spans(spans)
    parts = []
    position = 0
    for start, end in merged:
        gap_before, gap_after = (
            text[slice(*gaps[word_index])] for word_index in (start, end)
        )
        parts.append(text[position : gaps[start, 0]])
        if start > 0 and end < len(gaps) - 1:
            parts.append(gap_after if b"\n" in gap_after else gap_before)
        position = gaps[end, 1]
    return b"".join(parts) + text[position:], [
        (start, end - start) for start, end in merged
    ]


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
