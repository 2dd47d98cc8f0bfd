"""Byte-level BPE vocabulary: tokens and the merge rules that produce them."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from fieldgauge.llm.hashing import distinct


@dataclass(frozen=True)
class Vocabulary:
    """Token byte sequences, ordered by rank."""

    tokens: Sequence[bytes]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(lines))):
            raise ValueError("the ranks must count from 0 without gaps")
        if not {bytes([byte]) for byte in range(256)} <= set(tokens_by_rank.values()):
            raise ValueError("every single byte must be a token")
        return cls([tokens_by_rank[rank] for rank in range(len(lines))])

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from each token to its rank, which is also its token id."""
        return {token: rank for rank, token in enumerate(self.tokens)}

    def merges(self) -> Iterator[list[bytes]]:
        """Yield each token's merge pair in rank order; a single-byte token yields only itself.

        Rank files do not store merges, so each pair is recovered by applying lower-ranked merges
        to the token's bytes. Raises ValueError if the result is not a pair, which means the
        vocabulary was not produced by BPE training.
        """
        return (self._halves(rank, token) for rank, token in enumerate(self.tokens))

    def _halves(self, rank: int, token: bytes) -> list[bytes]:
        ranks = self.ranks
        parts = [token[idx : idx + 1] for idx in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            idx = pair_ranks.index(min(pair_ranks))
            if pair_ranks[idx] >= rank:
                raise ValueError(f"token {rank} is not a merge of two earlier tokens")
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts


class TokenTrie:
    """Token trie with a sorted edge array per depth, for vectorized lookup at every byte offset."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        data, offsets = _get_bytes_and_offsets(pa.array(vocabulary.tokens, pa.binary()))
        ranks = np.flatnonzero(np.diff(offsets))
        nodes, self._levels = np.zeros_like(ranks), []
        while len(ranks):
            positions = offsets[ranks] + len(self._levels)
            edges, nodes = np.unique(nodes * 256 + data[positions], return_inverse=True)
            is_terminal = positions + 1 == offsets[ranks + 1]
            node_ranks = np.full(len(edges), -1)
            node_ranks[nodes[is_terminal]] = ranks[is_terminal]
            self._levels.append((edges, node_ranks))
            ranks = ranks[~is_terminal]
            nodes = nodes[~is_terminal]

    def ranks_in(self, words: pa.Array) -> pa.Array:
        """Return the sorted ranks of the multi-byte tokens that occur in each word."""
        data, offsets = _get_bytes_and_offsets(words)
        positions = np.arange(offsets[0], offsets[-1])
        word_indices = np.arange(len(words)).repeat(np.diff(offsets))
        nodes = np.zeros_like(positions)
        matches = [positions[:0]]
        for depth, (edges, node_ranks) in enumerate(self._levels):
            edge_keys = nodes * 256 + data[positions]
            nodes = np.minimum(edges.searchsorted(edge_keys), len(edges) - 1)
            has_edge = edges[nodes] == edge_keys
            ranks = node_ranks[nodes]
            if depth:
                matches.append(
                    distinct((word_indices << 32 | ranks)[has_edge & (ranks >= 0)])
                )
            active = np.flatnonzero(
                has_edge & (positions + 1 < offsets[word_indices + 1])
            )
            if not len(active):
                break
            positions = positions[active] + 1
            word_indices = word_indices[active]
            nodes = nodes[active]
        sorted_matches = np.sort(np.concatenate(matches))
        list_offsets = sorted_matches.searchsorted(np.arange(len(words) + 1) << 32)
        return pa.ListArray.from_arrays(list_offsets, sorted_matches.astype(np.int32))


def _get_bytes_and_offsets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow string array."""
    _, offsets_buffer, data = words.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[words.offset :][: len(words) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets
