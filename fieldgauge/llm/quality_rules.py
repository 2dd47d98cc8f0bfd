"""Rule-based quality filters for within-document repetition and per-host boilerplate lines."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from fieldgauge.frames import join_skewed_aggregate
from fieldgauge.functions.names import top_level_column
from fieldgauge.llm.documents import (
    document_key,
    fields,
    make_row_udf,
    text_bytes,
    with_derived_columns,
    with_lookup_columns,
)
from fieldgauge.llm.hashing import hash_windows, hash_words
from fieldgauge.workspace import ScratchSpace

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


def apply_base_rules(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add full-text statistics and the ``base_failed`` flag, without a shuffle.

    * ``n_words`` and ``word_chars``: number of words and of code points within words.
    * ``n_symbols``: number of characters that are in :data:`SYMBOLS`.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a 3-word window that repeats in the text.

    A text fails if it is too short or too repetitive. All counts are zero for null and empty texts.
    """
    statistics_udf = make_row_udf(
        _compute_text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return with_derived_columns(
        docs, statistics_udf(text_bytes(text)), fields(*STATISTICS)
    ).withColumn(
        "base_failed",
        (n_words < min_words) | (100 * n_repeat_words > max_repeat_percent * n_words),
    )


def remove_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
    max_documents: int = 5,
    max_share: float = 0.002,
    min_words: int = 50,
    min_kept_share: float = 0.5,
) -> DataFrame:
    """Remove boilerplate lines based on their document frequency within each host.

    A line is boilerplate if it occurs in more than ``max_documents`` and more than ``max_share`` of
    a host's texts. Case, whitespace and digits are normalized before comparison. Identical texts
    count once, since deduplication handles those. Null is treated as its own host, and blank lines
    are preserved.

    Adds ``clean_text`` (null for a null text), ``n_removed_lines``, ``n_removed_words`` and
    ``depleted``, which is true if the removal left fewer than ``min_words`` words or less than
    ``min_kept_share`` of the original words. Texts are shuffled only if ``clean_text`` is used.
    """
    key = struct(
        document_key(id_column, text).alias("doc"), top_level_column(host).alias("host")
    )
    hash_lines_udf = make_row_udf(
        _hash_lines, "array<struct<number:int, hash:long, words:long>>"
    )
    with ScratchSpace(docs.sparkSession, "frequent_lines") as scratch:
        hashed_docs = scratch.store(
            docs.select(key, hash_lines_udf(text_bytes(text))).toDF("key", "lines")
        )
        total_words = aggregate(
            "lines.words", lit(0).cast("long"), lambda acc, x: acc + x
        )
        lines = (
            hashed_docs.withColumn("all_words", total_words)
            .select("key", "all_words", inline("lines"))
            .withColumn("line", struct("key.host", "hash"))
        )
        frequent_lines = scratch.store(
            _find_frequent_lines(hashed_docs, lines, max_documents, max_share)
        )
        removals = scratch.keep(
            lines.join(frequent_lines, "line", "semi")
            .select("key", "all_words", "number", "words")
            .distinct()
            .groupBy("key", "all_words")
            .agg(collect_list("number").alias("numbers"), F.sum("words").alias("words"))
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        remaining_words = removal.all_words - removal.words
        is_depleted = (remaining_words < min_words) | (
            remaining_words < min_kept_share * removal.all_words
        )
        clean_text = _remove_lines(top_level_column(text), removal.numbers)
        return {
            "clean_text": when(removal.isNull(), top_level_column(text)).otherwise(
                clean_text
            ),
            "n_removed_lines": zeroifnull(array_size(removal.numbers)).cast("long"),
            "n_removed_words": zeroifnull(removal.words),
            "depleted": coalesce(is_depleted, lit(False)),
        }

    return with_lookup_columns(docs, key, removals, build_output_columns)


def apply_quality_rules(
    docs: DataFrame, host: str = "source", id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Apply the default base and boilerplate rules, and add ``kept``, true if both pass."""
    evaluated_docs = remove_frequent_lines(
        apply_base_rules(docs, text), host, id_column, text
    )
    return evaluated_docs.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    word_hashes = hash_words(text.split())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(word_hashes),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_hashes),
    )


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    window_hashes = hash_windows(word_hashes, REPEAT_WINDOW)
    order = window_hashes.argsort()
    sorted_hashes = window_hashes[order]
    is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
    starts = np.concatenate([order[1:][is_duplicate], order[:-1][is_duplicate]])
    is_covered = np.zeros(len(word_hashes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.count_nonzero(is_covered)


def _hash_lines(text: bytes) -> list[tuple[int, int, int]]:
    normalized = (
        text.decode(errors="replace").lower().encode().translate(_DIGITS_TO_ZERO)
    )
    return [
        (line_number, xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63, len(words))
        for line_number, words in enumerate(map(bytes.split, normalized.split(b"\n")))
        if words
    ]


def _find_frequent_lines(
    hashed_docs: DataFrame, lines: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    """Return the lines whose per-host document frequency exceeds both thresholds.

    Distinct counts first partition by (group, text hash), so only partial counts are merged for a
    hot host or line, which avoids skew.
    """
    text_count = count_distinct("key.doc.hash")
    host_counts = hashed_docs.groupBy(struct("key.host").alias("host")).agg(
        text_count.alias("host_texts")
    )
    line_counts = (
        lines.groupBy("line")
        .agg(text_count.alias("texts"))
        .filter(col("texts") > max_documents)
    )
    joined = join_skewed_aggregate(
        line_counts.withColumn("host", struct("line.host")), host_counts, "host"
    )
    return joined.filter(col("texts") > max_share * col("host_texts")).select("line")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return transform(array(split(text, "\n")), join_remaining_lines)[0]
