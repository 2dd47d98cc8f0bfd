"""Tests for duplicate hash detection, checked against in-memory counts."""

import random
from collections import Counter

import numpy as np
import pytest

from fieldgauge.llm import collisions

HASH_LIST_SCHEMA = "owner long, hash array<long>, place array<long>"


@pytest.mark.parametrize("bucket_entries", [100, collisions.BUCKET_ENTRIES])
def test_returns_exactly_the_entries_with_duplicate_hashes(
    frame, monkeypatch, bucket_entries
):
    monkeypatch.setattr(collisions, "BUCKET_ENTRIES", bucket_entries)
    rng = random.Random(0)
    hash_pool = [rng.randrange(-(2**63), 2**63) for _ in range(5000)]
    hash_lists = [
        [7, *rng.choices(hash_pool, k=rng.randrange(30))] for _ in range(300)
    ] + [[], [1, 1, 1]]
    rows = [
        (owner, hashes, list(range(len(hashes))))
        for owner, hashes in enumerate(hash_lists)
    ]
    entries = [(owner, *entry) for owner, *fields in rows for entry in zip(*fields)]
    hash_counts = Counter(entry[1] for entry in entries)
    duplicates = collisions.find_duplicate_hash_entries(
        frame(HASH_LIST_SCHEMA, [(-1, None, None), *rows]).repartition(3)
    )
    assert sorted(map(tuple, duplicates.collect())) == sorted(
        e for e in entries if hash_counts[e[1]] > 1
    )


def test_skewed_hash_is_distributed_across_all_buckets():
    entries = np.stack([np.arange(10_000), np.full(10_000, 7)])
    payloads = collisions._pack_buckets(entries, 10)["entries"].to_pylist()
    bucket_sizes = [
        collisions._decompress_entries(payload, 2).shape[1] for payload in payloads
    ]
    assert sum(bucket_sizes) == 10_000 and max(bucket_sizes) < 1200


def test_empty_table(frame):
    assert (
        collisions.find_duplicate_hash_entries(frame(HASH_LIST_SCHEMA, [])).collect()
        == []
    )
