"""Synthetic test documents and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXT_SCHEMA = "doc_id long, text string"

# Names that conflict with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "held",
    "group",
    "node",
    "start",
    "first",
    "lines",
    "row",
    "a.b",
)


def words(seed: object, count: int) -> list[str]:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeinorstlu", k=rng.randint(2, 8))) for _ in range(count)
    ]


def prose(seed: object, count: int) -> str:
    """Return a line of random words."""
    return " ".join(words(seed, count))


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words with new tokens."""
    tokens = text.split(" ")
    for index in random.Random(str(seed)).sample(
        range(len(tokens)), min(num_edits, len(tokens))
    ):
        tokens[index] = f"x{seed}x{index}".replace(" ", "")
    return " ".join(tokens)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the conflicting columns, each with its own name as its value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(result: DataFrame) -> list:
    """Collect the result and assert that the conflicting columns passed through unchanged."""
    rows = result.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def shingles(text: str | None, shingle_size: int) -> frozenset:
    """Return the shingles of a text as tuples of words."""
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def components(sets: Mapping[Hashable, frozenset], threshold: str) -> dict:
    """Map each key to the smallest key in its connected component.

    Compares all pairs and links overlapping sets with Jaccard similarity of at least ``threshold``.
    """
    labels = {node: node for node in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= Fraction(threshold) * len(sets[left] | sets[right]):
            low, high = sorted([labels[left], labels[right]])
            if low != high:
                labels = {
                    node: low if label == high else label
                    for node, label in labels.items()
                }
    return labels
