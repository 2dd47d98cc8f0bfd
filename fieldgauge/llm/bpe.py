"""Byte-level BPE using Spark's higher-order functions, with the ranked merges as a literal.

:func:`apply_bpe_merges` applies the merges to a word's bytes in rank order. A merge can apply only
if its token occurs in the word, so all others are skipped. The corpus's distinct words are counted,
the most frequent are encoded once and broadcast as a cache, and the remaining rare words are
encoded inline. This avoids shuffling any text or id.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    desc,
    flatten,
    lit,
    octet_length,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from fieldgauge.functions.names import constant
from fieldgauge.llm.documents import text_bytes, with_derived_columns
from fieldgauge.llm.memory import releasing_memory
from fieldgauge.llm.pretokenize import split_texts
from fieldgauge.llm.vocabulary import TokenTrie, Vocabulary
from fieldgauge.parallelism import get_shuffle_partitions
from fieldgauge.workspace import ScratchSpace

MAX_SHARED_WORD_BYTES = 32

# Arrow rehashes the broadcast words on every lookup, so batch several chunks of words per lookup.
_CHUNKS_PER_LOOKUP = 4

# During merging, a token is the code point at its rank plus this offset: four bytes of UTF-8.
_TOKEN_CODE_POINT_OFFSET = 0x10000
_TOKEN_BYTES = 4

_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    shared_words: int = 2**19,
) -> DataFrame:
    """Add ``token_ids``, the encoding of each full text; null or empty text gives an empty list.

    There are no special tokens, and invalid UTF-8 is read as replacement characters. At most
    ``shared_words`` words of up to 32 bytes are broadcast; this limit does not affect the result.
    """
    trie = TokenTrie(vocabulary)
    ranks_udf = arrow_udf(lambda words: trie.ranks_in(words), "array<int>")
    with ScratchSpace(docs_df.sparkSession, "words") as scratch:
        frequent_words_df = _find_frequent_words(
            docs_df.select(text_bytes(text_column)), shared_words, scratch
        )
        token_ids = apply_bpe_merges(col("word"), col("ranks"), vocabulary).alias("ids")
        encoded_words_df = frequent_words_df.withColumn(
            "ranks", ranks_udf("word")
        ).select("word", token_ids)
        compressed_batches = [
            row.part
            for row in encoded_words_df.mapInArrow(
                _compress_batches, "part binary"
            ).collect()
        ]
    broadcast_cache = docs_df.sparkSession.sparkContext.broadcast(compressed_batches)

    @releasing_memory
    def look_up_cached_words(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_words, cached_ids = _decompress_batches(broadcast_cache.value)
        for texts in text_batches:
            chunks = split_texts(texts)
            while chunk_group := list(islice(chunks, _CHUNKS_PER_LOOKUP)):
                cache_indices = pc.index_in(
                    pa.chunked_array(chunk_group), cached_words
                ).combine_chunks()
                for chunk in chunk_group:
                    yield _split_into_token_runs(
                        chunk, cached_ids.take(cache_indices[: len(chunk)]), trie
                    )
                    cache_indices = cache_indices[len(chunk) :]

    def encode_run(run: Column) -> Column:
        return concat(run.ids, apply_bpe_merges(run.word, run.ranks, vocabulary))

    token_runs_udf = arrow_udf(
        look_up_cached_words,
        "array<struct<ids:array<int>, word:string, ranks:array<int>>>",
    )
    return with_derived_columns(
        docs_df,
        token_runs_udf(text_bytes(text_column)),
        lambda runs: {"token_ids": flatten(transform(runs, encode_run))},
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to bytes; null for a null list. Ids must be in range."""
    base64_tokens = [base64.b64encode(token).decode() for token in vocabulary.tokens]
    # Only strings can be joined in linear time; the casts leave the bytes unchanged.
    tokens = constant(base64_tokens, "array<binary>").cast("array<string>")
    decoded_tokens = _bind_once(
        tokens,
        lambda tokens_by_rank: transform(token_ids, lambda rank: tokens_by_rank[rank]),
    )
    return array_join(decoded_tokens, "").cast("binary")


def apply_bpe_merges(word: Column, ranks: Column, vocabulary: Vocabulary) -> Column:
    """Return a word's token ids. ``ranks`` must be sorted and include every token in the word.

    Each token is represented by one character, so a merge is a string replacement. Like BPE, it
    runs left to right without overlaps, and a long run of repeats needs no extra steps.
    """

    def tokens_to_chars(*tokens: bytes) -> str:
        return "".join(
            chr(_TOKEN_CODE_POINT_OFFSET + vocabulary.ranks[token]) for token in tokens
        )

    # Spark scans maps linearly and prints them in every plan, so use a packed binary literal:
    # each rank has a record of its token pair and merged token. Single-byte records are blank.
    merge_records = (
        (
            tokens_to_chars(*pair, token).encode()
            if len(pair) == 2
            else b" " * 3 * _TOKEN_BYTES
        )
        for pair, token in zip(vocabulary.merges(), vocabulary.tokens)
    )
    all_bytes = bytes(range(256))
    byte_tokens = translate(
        F.decode(word.cast("binary"), "ISO-8859-1"),
        all_bytes.decode("latin-1"),
        tokens_to_chars(*(bytes([byte]) for byte in all_bytes)),
    )

    def apply_all_merges(merge_table: Column) -> Column:
        def apply_merge(acc: Column, rank: Column) -> Column:
            record_offset = rank * (3 * _TOKEN_BYTES)
            token_pair = substring(merge_table, record_offset + 1, 2 * _TOKEN_BYTES)
            merged_token = substring(
                merge_table, record_offset + (2 * _TOKEN_BYTES + 1), _TOKEN_BYTES
            )
            return replace(acc, token_pair.cast("string"), merged_token.cast("string"))

        return aggregate(ranks, byte_tokens, apply_merge)

    merged_word = _bind_once(lit(b"".join(merge_records)), apply_all_merges)
    token_ids = transform(
        split(merged_word, ""), lambda char: F.ascii(char) - _TOKEN_CODE_POINT_OFFSET
    )
    return when(word != "", token_ids).otherwise(array())


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Hoist a constant out of a loop; on local rows, Spark would reparse it on every iteration."""
    return transform(array(value), body)[0]


def _find_frequent_words(
    texts_df: DataFrame, max_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return up to ``max_words`` of the most frequent words that occur more than once."""

    @releasing_memory
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = pa.chunked_array(
                split_texts(batch[0]), pa.string()
            ).value_counts()
            yield pa.record_batch(batch_counts.flatten(), ["word", "uses"])

    partial_counts_df = texts_df.mapInArrow(count_batch_words, "word string, uses long")
    short_words_df = partial_counts_df.filter(
        octet_length("word") <= MAX_SHARED_WORD_BYTES
    )
    word_counts_df = scratch.store(
        short_words_df.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    # The unpartitioned window is small: N words have fewer than sqrt(2N) distinct frequencies.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("uses")))
    histogram_df = (
        word_counts_df.groupBy("uses").count().withColumn("so_far", cumulative_count)
    )
    min_frequency = (
        histogram_df.filter(col("so_far") <= max_words).agg(F.min("uses")).first()[0]
    )
    return word_counts_df.filter(col("uses") >= min_frequency).repartition(
        get_shuffle_partitions(texts_df.sparkSession)
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress batches of words and ids, so that only tasks ever hold them uncompressed."""
    for batch in batches:
        yield pa.record_batch(
            {"part": [zstandard.compress(batch.cast(_WORD_IDS_SCHEMA).serialize())]}
        )


def _decompress_batches(compressed_batches: list[bytes]) -> list[pa.Array]:
    batches = [
        pa.ipc.read_record_batch(zstandard.decompress(payload), _WORD_IDS_SCHEMA)
        for payload in compressed_batches
    ]
    return [
        column.combine_chunks()
        for column in pa.Table.from_batches(batches, _WORD_IDS_SCHEMA)
    ]


def _split_into_token_runs(
    words: pa.Array, token_ids: pa.Array, trie: TokenTrie
) -> pa.Array:
    """Split texts into runs of cached ids, each ending in an uncached word or null (end of text)."""
    miss_indices = np.flatnonzero(token_ids.is_null().to_numpy(zero_copy_only=False))
    cached_ids = pa.ListArray.from_arrays(
        np.append(0, token_ids.offsets.to_numpy()[miss_indices]), token_ids.values
    )
    uncached_words = words.take(miss_indices)
    fields = {
        "ids": cached_ids,
        "word": uncached_words,
        "ranks": trie.ranks_in(uncached_words),
    }
    runs = pa.StructArray.from_arrays(fields.values(), list(fields))
    text_ends = (
        np.flatnonzero(uncached_words.is_null().to_numpy(zero_copy_only=False)) + 1
    )
    return pa.ListArray.from_arrays(np.append(0, text_ends), runs)
