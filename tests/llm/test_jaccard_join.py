"""Tests for the Jaccard join: parity with brute force and prefix signature guarantees."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from fieldgauge.llm import linking
from fieldgauge.llm.documents import select_keyed_texts, join_texts
from fieldgauge.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    compute_prefix_signatures,
)
from fieldgauge.session import temporary_settings
from fieldgauge.workspace import ScratchSpace
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_and_check_passthrough,
    components,
    replace_words,
    prose,
    shingles,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan, collect_plan_metrics, collect_row_counts


def varied_texts():
    """Build varied near-duplicate clusters, a transitive chain, and texts sharing only a passage."""
    texts = [
        replace_words(prose(size, size), f"{size}-{variant}", variant * size // 250)
        for size in (2, 5, 12, 33, 66, 130, 300)
        for variant in range(8)
    ]
    texts += [
        replace_words(prose("crowd", 120), variant, 1 + variant % 3)
        for variant in range(90)
    ]
    texts += [" ".join(words("chain", 400)[start:][:100]) for start in range(0, 120, 4)]
    texts += [f"{prose('passage', 100)} {prose(seed, 40)}" for seed in range(30)]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "9/10", "1"])
def test_sets_at_threshold_share_a_signature(threshold):
    min_similarity = Fraction(threshold)
    rng = np.random.default_rng(0)
    for trial in range(1500):
        union_size = int(rng.integers(1, 200))
        tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
        classes = np.sort(
            rng.choice([1, 2, 3], union_size, p=rng.dirichlet([0.3, 0.5, 0.5]))
        )
        n_unshared = union_size - math.ceil(min_similarity * union_size)
        # Put the unshared tokens early in the order, the worst case for prefix filtering.
        unshared = rng.choice(
            min(union_size, n_unshared * (1 + trial % 3)), n_unshared, replace=False
        )
        left_signatures, right_signatures = (
            compute_prefix_signatures(
                np.delete(tokens, removed), np.delete(classes, removed), min_similarity
            )
            for removed in np.split(unshared, [rng.integers(n_unshared + 1)])
        )
        assert np.intersect1d(left_signatures, right_signatures).size


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    rare, frequent = (
        compute_prefix_signatures(
            tokens, np.full(len(tokens), token_class), Fraction(9, 10)
        )
        for token_class in (1, 3)
    )
    assert len(rare) == 1001 < len(frequent) < 5000
    assert not np.intersect1d(rare, frequent).size


def test_tokens_far_beyond_prefix_are_not_sorted():
    sorted_lengths = []

    class ArgsortSpy(np.ndarray):
        def argsort(self, **kwargs):
            sorted_lengths.append(len(self))
            return np.asarray(self).argsort(**kwargs)

    tokens = np.random.default_rng(0).integers(2**64, size=15_000, dtype=np.uint64)
    compute_prefix_signatures(
        tokens.view(ArgsortSpy), np.full(len(tokens), 2), Fraction(9, 10)
    )
    assert 0 < max(sorted_lengths) < len(tokens) / 2


@pytest.mark.parametrize("shares", [(0, 1, 0), (0, 0, 1), (0.03, 0.1, 0.87)])
def test_each_prefix_combination_has_one_signature(shares):
    rng = np.random.default_rng(0)
    for _ in range(50):
        tokens = rng.integers(2**63, size=200, dtype=np.uint64)
        classes = np.sort(rng.choice([1, 2, 3], len(tokens), p=shares))
        # A 200-token set allows 20 unshared tokens and has 26 subclasses in classes 2 and 3.
        subclass_counts, combination_counts = Counter(), []
        for token, token_class in zip(tokens.tolist(), classes.tolist()):
            combination_counts.append(
                math.comb(subclass_counts[token_class, token % 26], token_class - 1)
            )
            subclass_counts[token_class, token % 26] += 1
        signatures = compute_prefix_signatures(tokens, classes, Fraction(9, 10))
        assert (
            len(signatures)
            == len(set(signatures))
            == sum([n for n in combination_counts if n][:21])
        )


@pytest.mark.parametrize(
    "threshold, width, chunk_sets", [("0.9", 3, 4), ("0.8", 5, 128)]
)
def test_matches_brute_force(frame, monkeypatch, threshold, width, chunk_sets):
    monkeypatch.setattr(linking, "CHUNK_SETS", chunk_sets)
    texts = varied_texts()
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    rows = jaccard_components(
        frame(TEXT_SCHEMA, texts.items()), float(threshold), width
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == components(
        shingle_sets, threshold
    )
    assert all(row.n_shingles == len(shingle_sets[row.doc_id]) for row in rows)


def test_saturated_counters_do_not_change_components(frame):
    texts = varied_texts()
    expected = components(
        {doc_id: shingles(text, 3) for doc_id, text in texts.items()}, "0.9"
    )
    edge_cases = [(0, texts[0]), (None, texts[0]), (-1, None), (-2, "")]
    components_df = jaccard_components(
        frame(TEXT_SCHEMA, [*texts.items(), *edge_cases]), 0.9, 3, count_bits=8
    )
    assert collect_row_counts(
        components_df.select("doc_id", "component_id")
    ) == Counter([*expected.items(), (0, 0), (None, 0), (-1, -1), (-2, -2)])


def test_large_near_duplicate_cluster_avoids_pairing_all_chunks(frame, monkeypatch):
    original_remaining_tiles = linking._remaining_tiles
    tile_counts = []

    def spy_remaining_tiles(members):
        tiles = original_remaining_tiles(members)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(linking, "_remaining_tiles", spy_remaining_tiles)
    texts = [
        (doc_id, replace_words(prose("mass", 150), doc_id, 1)) for doc_id in range(2000)
    ]
    components_df = jaccard_components(frame(TEXT_SCHEMA, texts))
    assert [
        tuple(row) for row in components_df.groupBy("component_id").count().collect()
    ] == [(0, 2000)]
    assert tile_counts == [0]


def test_fetched_sets_are_shuffled_once(spark, frame):
    rng = random.Random(0)
    # Use words of up to three digits so the shingle set is much larger than its text.
    text = " ".join(str(rng.randrange(1000)) for _ in range(30_000))
    docs = frame(TEXT_SCHEMA, [(1, text), (2, f"{text} more")])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_sizes = collect_plan_metrics(
            lambda: jaccard_components(docs), "Exchange", "dataSize"
        )
    set_bytes = 2 * 8 * len(shingles(text, 5))
    assert sum(size >= set_bytes for size in shuffle_sizes) == 1


def test_join_texts_shuffles_texts_once_and_deduplicates(spark, frame):
    rows = [
        (1, "one"),
        (1, "one"),
        (1, "other"),
        (None, "no id"),
        (2, None),
        (3, "unwanted"),
    ]
    texts = select_keyed_texts(frame(TEXT_SCHEMA, rows), "doc_id", "text")
    requested_keys = texts.filter("key.id IS DISTINCT FROM 3").select("key").distinct()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(spark, settings), ScratchSpace(spark, "texts") as scratch:
        joined = join_texts(requested_keys, texts, scratch).selectExpr(
            "key.id", "string(text)"
        )
        assert get_executed_plan(joined).count("Exchange hashpartitioning") == 2
        assert collect_row_counts(joined) == Counter(
            [(1, "one"), (1, "other"), (None, "no id"), (2, "")]
        )


LONG_TEXT = prose("long", 100_000)
EDGE_CASE_ROWS = [
    (1, None, 1),
    (2, "", 2),
    (3, " \n", 3),
    (4, "Two\tWORDS", 4),
    (5, "two words", 4),
    (5, "two words", 4),
    (None, "two  words", 4),
    (None, "alone", None),
    (6, "É", 6),
    (7, "é", 7),
    (7, "é", 7),
    (9, "É", 6),
    (9, LONG_TEXT, 8),
    (8, replace_words(LONG_TEXT, 0, 100), 8),
]


def test_edge_case_rows(frame):
    docs = with_conflicting_columns(
        frame(f"{TEXT_SCHEMA}, expected long", EDGE_CASE_ROWS)
    )
    rows = collect_and_check_passthrough(jaccard_components(docs, count_bits=8))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.component_id == row.expected for row in rows)


def test_drop_near_duplicates_keeps_one_row_per_component(frame):
    docs = with_conflicting_columns(
        frame(f"{TEXT_SCHEMA}, expected long", EDGE_CASE_ROWS)
    )
    rows = collect_and_check_passthrough(drop_near_duplicates(docs, count_bits=8))
    assert Counter(row.doc_id for row in rows) == Counter([None, 1, 2, 3, 4, 6, 7, 8])


def test_empty_table(frame):
    assert jaccard_components(frame(TEXT_SCHEMA, [])).collect() == []
