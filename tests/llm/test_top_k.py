"""Tests for exact top-k search, checked against brute force."""

import math
import random

import pytest
from pyspark.sql.functions import col

from fieldgauge.llm.top_k import quantize, top_k_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, corpus, k):
    def filter_valid_rows(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    neighbors = []
    for query_id, query in filter_valid_rows(queries):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid_rows(corpus)
            if vec_id != query_id
        )
        ranked = enumerate(scored[:k], 1)
        neighbors += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("spread, k", [(1, 7), (40, 5), (40, 500), (2**28, 3)])
def test_matches_brute_force_with_ties_and_edge_case_rows(frame, spread, k):
    rng = random.Random(spread)
    corpus = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(4)])
        for vec_id in range(100)
    ]
    corpus += [(vec_id, corpus[0][1]) for vec_id in range(-50, 0)]
    corpus += [
        (None, [1]),
        (200, None),
        (201, [1, None]),
        (202, []),
        (203, [9] * 6),
        corpus[1],
    ]
    queries = corpus[::9] + corpus[-6:] + corpus[:1]
    result = top_k_inner_products(
        frame(VECTOR_SCHEMA, queries),
        with_conflicting_columns(frame(VECTOR_SCHEMA, corpus)),
        k,
        block_rows=20,
    )
    assert collect_sorted_rows(result) == brute_force_top_k(queries, corpus, k)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(frame):
    vectors = [[0.5, -0.01], [], None, [1.0, None], [math.nan], [-math.inf]]
    rows = (
        frame("vector array<float>", vectors)
        .select(quantize(col("vector"), 64))
        .collect()
    )
    assert [row[0] for row in rows] == [[32, -1], [], None, None, None, None]


def test_no_candidates_and_overflow(frame):
    empty_df, single_row_df, overflow_df = (
        frame(VECTOR_SCHEMA, rows) for rows in ([], [(1, [2])], [(1, [2**40])])
    )
    for queries, corpus in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_products(queries, corpus, 3).collect() == []
    with pytest.raises(ValueError, match="overflow"):
        top_k_inner_products(overflow_df, overflow_df, 3)
