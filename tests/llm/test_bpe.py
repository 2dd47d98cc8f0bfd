"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import array, col, lit, sequence

from fieldgauge.llm import pretokenize, queries
from fieldgauge.llm.bpe import decode, encode, apply_bpe_merges
from fieldgauge.llm.pretokenize import SPLIT_PATTERN, split_texts
from fieldgauge.llm.vocabulary import Vocabulary
from fieldgauge.plans.warehouse import read_table
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_and_check_passthrough,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def odd_texts(vocabulary):
    rng = random.Random(0)
    alphabet = "ab's 'LL\n\r\t\0\x1c\x85\xa0\u2028\u200b\ufeff0½\u0663é\u0301中文😀\U0001e290=.$\\"
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens]
    return [
        *(None, "", " ", "<|endoftext|>", "same", "same", "it's  they'LL \n\n x"),
        *(
            "a" * 100_001,
            " " * 5000 + "x",
            "=" * 777,
            "ab" * 5000,
            prose("long", 20_000),
        ),
        prose("one word", 10_000).replace(" ", ""),
        *("".join(rng.choices(alphabet, k=60)) for _ in range(60)),
        *("".join(rng.choices(tokens, k=40)) for _ in range(60)),
    ]


def test_split_texts_matches_regex_findall(monkeypatch):
    monkeypatch.setattr(pretokenize, "BATCH_CHARACTERS", 5000)
    rng = random.Random(0)
    alphabet = "ab's'tl'rev md  \n\t\0\x1c\x85\xa0é中😀1½.$"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(30_000)]
    batches = split_texts(pa.array([text.encode() for text in texts]))
    expected = [
        word for text in texts for word in (*regex.findall(SPLIT_PATTERN, text), None)
    ]
    assert pa.chunked_array(batches).to_pylist() == expected


@pytest.mark.parametrize("shared_words", [0, 300])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    frame, vocabulary, expected_ids, shared_words
):
    texts = odd_texts(vocabulary)
    docs = with_conflicting_columns(
        frame(TEXT_SCHEMA, [(None, text) for text in texts])
    )
    encoded = encode(docs, vocabulary, shared_words=shared_words)
    decoded_col = decode(col("token_ids"), vocabulary)
    rows = collect_and_check_passthrough(encoded.withColumn("back", decoded_col))
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.back for row in rows] == [(text or "").encode() for text in texts]


def test_applying_all_merges_matches_tiktoken(frame, vocabulary, expected_ids):
    words = [" unbelievably", "aaaaaaa", "Größe", "\0\0"]
    all_ranks = sequence(lit(0), lit(len(vocabulary.tokens) - 1))
    merged = frame("word string", words).select(
        apply_bpe_merges(col("word"), all_ranks, vocabulary)
    )
    assert [row[0] for row in merged.toDF("ids").collect()] == list(
        map(expected_ids, words)
    )


def test_rejects_token_unreachable_by_merges(vocabulary):
    with pytest.raises(ValueError, match="token 256"):
        apply_bpe_merges(
            lit("abc"), array(), Vocabulary([*vocabulary.tokens[:256], b"abc"])
        )


def test_corpus_token_digests_match_reference(spark, data_dir, expected_ids):
    documents = read_table(spark, data_dir, "documents")
    rows = (
        queries.compute_token_digests(spark, data_dir)
        .join(documents, "doc_id")
        .collect()
    )
    assert len(rows) == documents.count()
    for row in rows:
        ids = np.array(expected_ids(row.text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_decode_returns_raw_bytes_including_invalid_utf8(frame, vocabulary):
    token_ids_df = frame(
        "ids array<int>", [[vocabulary.tokens.index(b"\xff")], [], None]
    )
    rows = token_ids_df.select(decode(col("ids"), vocabulary)).collect()
    assert [row[0] for row in rows] == [b"\xff", b"", None]


def test_empty_table_and_incomplete_vocabulary(frame, vocabulary, tmp_path):
    assert encode(frame(TEXT_SCHEMA, []), vocabulary).collect() == []
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary.from_rank_file(tmp_path / "ranks")
