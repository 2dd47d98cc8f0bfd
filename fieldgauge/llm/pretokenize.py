"""Vectorized pre-tokenization for byte-level BPE.

Texts are split into words, the matches of :data:`SPLIT_PATTERN`, and BPE merges only within a word.
Word boundaries depend only on neighbouring characters, so a whole batch is split with array
operations, without allocating a string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from fieldgauge.llm.documents import values

# Pre-tokenization pattern used by the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Flush a batch of texts once it reaches this many characters.
BATCH_CHARACTERS = 2**21

_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)
_CHAR_CLASS_PATTERN = r"(\p{L})|(\p{N})|(\s)|"


def split_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the words of UTF-8 texts in batches, with a null marking the end of each text."""
    batch, num_chars = [], 0
    for text in values(texts):
        batch.append(text.decode(errors="replace"))
        num_chars += len(batch[-1])
        if num_chars >= BATCH_CHARACTERS:
            yield _split_batch(batch)
            batch, num_chars = [], 0
    if batch:
        yield _split_batch(batch)


def _split_batch(texts: list[str]) -> pa.Array:
    joined = "\0".join([*texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_classes = _classify_code_points(code_points)
    char_classes[np.cumsum([len(text) + 1 for text in texts]) - 1] = _END
    starts = np.flatnonzero(_find_word_starts(code_points, char_classes))
    utf8_bytes = joined.encode()
    # A character's byte offset is its index plus the number of preceding continuation bytes.
    continuation_offsets = np.flatnonzero(
        np.frombuffer(utf8_bytes, np.uint8) & 0xC0 == 0x80
    )
    next_word_indices = starts.searchsorted(
        continuation_offsets - np.arange(len(continuation_offsets))
    )
    offsets = np.append(starts, len(code_points))
    offsets += np.bincount(next_word_indices, minlength=len(offsets)).cumsum()
    validity_bitmap = np.packbits(char_classes[starts] != _END, bitorder="little")
    buffers = map(pa.py_buffer, (validity_bitmap, offsets.astype(np.int32), utf8_bytes))
    return pa.Array.from_buffers(pa.string(), len(starts), list(buffers))


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup_table = np.zeros(0x110000, np.uint8)
    pattern = regex.compile(_CHAR_CLASS_PATTERN)
    for code_point in (
        *range(128),
        *np.unique(code_points[code_points >= 128]).tolist(),
    ):
        lookup_table[code_point] = pattern.match(chr(code_point)).lastindex or _OTHER
    return lookup_table[code_points]


def _find_word_starts(code_points: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    is_start = np.append(True, char_classes[1:] != char_classes[:-1]) | (
        char_classes == _END
    )
    # The last whitespace character before a word is split off, but a plain space prefixes the word.
    is_space_before_word = (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
    is_start[:-1] |= is_space_before_word
    is_start[1:] &= ~(is_space_before_word & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
