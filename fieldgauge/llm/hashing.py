"""Hash the words, shingles and MinHash bands of a text into arrays of 64-bit values."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)

# Number of shingles permuted at a time, which bounds memory usage for very long texts.
_SLICE_SIZE = 2048


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each hash."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> _HALF_HASH_BITS
    return mixed


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words in order; shorter input gives an empty array."""
    if width == 1 or len(word_hashes) < width:
        return word_hashes if width == 1 else word_hashes[:0]
    # Each window combines the hashes of its two halves, so recursion depth is O(log width).
    shift = width // 2
    half_hashes = hash_windows(word_hashes, width - shift)
    return mix_hash_bits(half_hashes[:-shift] + np.uint64(width)) + half_hashes[shift:]


def hash_lowercase_words(text: bytes) -> np.ndarray:
    """Return a hash for each word of a text, after ASCII lowercasing."""
    return hash_words(text.lower().split())


def build_shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of the lowercased words.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    word_hashes = hash_lowercase_words(text)
    return (
        distinct(hash_windows(word_hashes, min(width, len(word_hashes))))
        if len(word_hashes)
        else word_hashes
    )


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct hashes, sorted."""
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[find_run_starts(sorted_hashes)]


def find_run_starts(items: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal items."""
    is_run_start = np.ones(len(items), bool)
    is_run_start[1:] = items[1:] != items[:-1]
    return is_run_start.nonzero()[0]


class MinHashBanding:
    """MinHash LSH with enough bands to reach a target recall at a given similarity.

    Two sets of Jaccard similarity ``s`` collide in a band of ``rows`` hashes with probability
    ``s ** rows``, so the false negative probability is ``(1 - s ** rows) ** bands``.
    """

    def __init__(self, similarity: float, recall: float, rows: int) -> None:
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        miss_prob = 1 - similarity**rows
        self.rows = rows
        self.bands = (
            math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1
        )
        seeds = hash_words([b"permutation %d" % i for i in range(rows * self.bands)])
        self._factors = seeds | np.uint64(1)

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets of the given similarity collide in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per band for a non-empty shingle set."""
        minhashes = (shingles[:_SLICE_SIZE, None] * self._factors).min(axis=0)
        for start in range(_SLICE_SIZE, len(shingles), _SLICE_SIZE):
            permuted = shingles[start : start + _SLICE_SIZE, None] * self._factors
            minhashes = np.minimum(minhashes, permuted.min(axis=0))
        return mix_hash_bits(minhashes).reshape(self.bands, self.rows).sum(axis=1)
