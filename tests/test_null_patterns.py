"""Tests that compare null patterns and null co-occurrence with brute-force results."""

import itertools
import random
from collections import Counter

import pytest

from fieldgauge.operators.null_patterns import (
    find_frequent_null_sets,
    null_cooccurrence,
    null_patterns,
)
from tests.support import collect_sorted_rows


def make_table_with_nulls(frame, width, height):
    """Return a DataFrame with partially correlated nulls, and each row's null column names."""
    rng = random.Random(width)
    names = [f"c{index}" for index in range(width)]
    null_rates = [0.0, 1.0, 0.9, *(rng.uniform(0.01, 0.3) for _ in names[3:])]
    rows = []
    for _ in range(height):
        forced_null_indices = range(3, width, 3) if rng.random() < 0.1 else ()
        null_mask = [
            rng.random() < rate or index in forced_null_indices
            for index, rate in enumerate(null_rates)
        ]
        rows.append(tuple(None if is_null else 1 for is_null in null_mask))
    null_columns = [
        [name for name, value in zip(names, row) if value is None] for row in rows
    ]
    return frame(", ".join(f"{name} int" for name in names), rows), null_columns


@pytest.mark.parametrize("width", [5, 70])
def test_null_patterns_match_brute_force(frame, width):
    df, null_columns = make_table_with_nulls(frame, width, 200)
    assert collect_sorted_rows(null_patterns(df, df.columns)) == sorted(
        (",".join(names), len(names), count, count / 200)
        for names, count in Counter(map(tuple, null_columns)).items()
    )


@pytest.mark.parametrize("width, height", [(5, 200), (70, 50), (4, 0)])
def test_null_cooccurrence_matches_brute_force(frame, width, height):
    df, null_columns = make_table_with_nulls(frame, width, height)
    null_rows = {
        name: {index for index, row in enumerate(null_columns) if name in row}
        for name in df.columns
    }
    expected = []
    for a, b in itertools.combinations(sorted(df.columns), 2):
        both_null = len(null_rows[a] & null_rows[b])
        either_null = len(null_rows[a] | null_rows[b])
        expected.append(
            (
                a,
                b,
                len(null_rows[a]),
                len(null_rows[b]),
                both_null,
                both_null / either_null if either_null else None,
            )
        )
    assert collect_sorted_rows(null_cooccurrence(df, df.columns)) == expected


@pytest.mark.parametrize("width, height", [(6, 100), (23, 300), (12, 3), (4, 0)])
def test_frequent_null_sets_match_brute_force(frame, width, height):
    df, null_columns = make_table_with_nulls(frame, width, height)
    null_counts = Counter(itertools.chain.from_iterable(null_columns))
    transactions = [
        sorted(name for name in row if 5 * null_counts[name] <= 4 * height)
        for row in null_columns
    ]
    itemset_counts = Counter(
        itemset
        for row in transactions
        for size in range(1, len(row) + 1)
        for itemset in itertools.combinations(row, size)
    )
    assert collect_sorted_rows(find_frequent_null_sets(df, df.columns)) == sorted(
        (",".join(itemset), len(itemset), count)
        for itemset, count in itemset_counts.items()
        if 50 * count >= height
    )
