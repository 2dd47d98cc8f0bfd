"""Detect license notices using MinHash LSH for retrieval and shingle containment for verification.

Templates are grouped by length. A group with stride ``s`` scans sliding windows of ``2 * s``
shingles, so any notice of up to ``s`` shingles fits entirely in one window. This gives a lower
bound on the Jaccard similarity between a matching window and its template, and the bands are tuned
to that bound.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from fieldgauge.llm.documents import make_row_udf, text_bytes, with_derived_columns
from fieldgauge.llm.hashing import MinHashBanding, distinct, hash_windows, hash_words
from fieldgauge.llm.license_templates import TEMPLATES

SHINGLE_WORDS = 3
BAND_ROWS = 2

# A notice with inserted words still fits in a window at up to this multiple of its template length.
WINDOW_LENGTH_FACTOR = 1.25

# Lowercases ASCII letters and replaces ASCII punctuation with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)
# Matches UTF-8 encoded Latin-1 symbols (e.g. the copyright sign) and the General Punctuation block.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81][\x80-\xbf]")


class LicenseMatch(NamedTuple):
    """A verified license notice. Offsets are zero-based and count words (alphanumeric runs)."""

    license: str
    containment: float
    first_word: int
    n_words: int


class TemplateIndex:
    """A MinHash LSH index of (license, text) templates that is sent to every task."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        containment: float = 0.8,
        recall: float = 0.9999,
    ) -> None:
        if not 0 < containment <= 1:
            raise ValueError("containment must be in (0, 1]")
        by_stride = defaultdict(list)
        for license_id, template_text in templates:
            shingles = _hash_shingles(template_text.encode())
            if not len(shingles):
                raise ValueError(
                    f"a template of {license_id} has fewer than {SHINGLE_WORDS} words"
                )
            stride = 2 ** math.ceil(math.log2(WINDOW_LENGTH_FACTOR * len(shingles)))
            by_stride[stride].append((license_id, distinct(shingles)))
        if not by_stride:
            raise ValueError("there are no templates")
        self.groups = [
            _TemplateGroup(*group, containment, recall) for group in by_stride.items()
        ]
        self._known = distinct(np.concatenate([group.known for group in self.groups]))

    def scan(self, text: bytes) -> list[LicenseMatch]:
        """Return notices in text order, resolving overlaps by highest containment."""
        shingles = _hash_shingles(text)
        hits = np.flatnonzero(_is_in_sorted(shingles, self._known))
        if not len(hits):
            return []
        matches = {
            match for group in self.groups for match in group.matches(shingles, hits)
        }
        is_covered = np.zeros(len(shingles) + SHINGLE_WORDS, bool)
        notices = []
        for match in sorted(matches, key=lambda m: (-m.containment, -m.n_words, m)):
            span = slice(match.first_word, match.first_word + match.n_words)
            if not is_covered[span].any():
                is_covered[span] = True
                notices.append(match)
        return sorted(notices, key=lambda m: m.first_word)


def scan_licenses(
    docs: DataFrame, index: TemplateIndex | None = None, text: str = "text"
) -> DataFrame:
    """Add ``notices`` (:class:`LicenseMatch` structs) and sorted distinct ``licenses``; no shuffle.

    A notice must contain at least the index's ``containment`` fraction of a template's shingles,
    ignoring case, punctuation and line breaks. Such notices are detected with at least the index's
    ``recall``, and nothing else is reported. Ties are broken by longest notice, then by license
    sort order. A null text or a text without notices gets two empty arrays.
    """
    scan_udf = make_row_udf(
        (index or TemplateIndex()).scan,
        "array<struct<license:string, containment:double, first_word:long, n_words:long>>",
    )

    def derive_columns(notices: Column) -> dict[str, Column]:
        return {
            "licenses": array_sort(array_distinct(notices.license)),
            "notices": notices,
        }

    return with_derived_columns(docs, scan_udf(text_bytes(text)), derive_columns)


class _TemplateGroup:
    """Templates of similar length that share a window size and LSH banding parameters."""

    def __init__(
        self,
        stride: int,
        templates: list[tuple[str, np.ndarray]],
        containment: float,
        recall: float,
    ) -> None:
        self.stride = stride
        self.templates = templates
        self.containment = containment
        self.known = distinct(np.concatenate([shingles for _, shingles in templates]))
        min_size = min(len(shingles) for _, shingles in templates)
        min_overlap = containment * min_size
        self.least_similarity = min_overlap / (2 * stride + min_size - min_overlap)
        self.banding = MinHashBanding(self.least_similarity, recall, BAND_ROWS)
        self.by_band = defaultdict(list)
        for template_idx, (_, shingles) in enumerate(templates):
            for key in self.banding.keys(shingles).tolist():
                self.by_band[key].append(template_idx)

    def matches(self, shingles: np.ndarray, hits: np.ndarray) -> Iterator[LicenseMatch]:
        # Skip windows with no shingle from these templates, as they cannot share a MinHash value.
        hit_blocks = hits[_is_in_sorted(shingles[hits], self.known)] // self.stride
        for start in (
            np.union1d(hit_blocks, np.maximum(hit_blocks - 1, 0)) * self.stride
        ):
            window = shingles[start : start + 2 * self.stride]
            shared_bands = self.by_band.keys() & self.banding.keys(window).tolist()
            for template_idx in {
                idx for key in shared_bands for idx in self.by_band[key]
            }:
                license_id, template = self.templates[template_idx]
                positions = np.flatnonzero(_is_in_sorted(window, template))
                containment = len(distinct(window[positions])) / len(template)
                if containment >= self.containment:
                    first, last = _find_min_covering_span(positions, window[positions])
                    yield LicenseMatch(
                        license_id,
                        containment,
                        int(start) + first,
                        last - first + SHINGLE_WORDS,
                    )


def _find_min_covering_span(
    positions: np.ndarray, shingles: np.ndarray
) -> tuple[int, int]:
    """Return the inclusive bounds of the shortest span containing every distinct shingle."""
    num_distinct = len(distinct(shingles))
    last_seen = {}
    spans = []
    for position, shingle in zip(positions.tolist(), shingles.tolist()):
        last_seen[shingle] = position
        if len(last_seen) == num_distinct:
            spans.append((min(last_seen.values()), position))
    return min(spans, key=lambda span: span[1] - span[0])


def _hash_shingles(text: bytes) -> np.ndarray:
    words = (
        _MULTIBYTE_PUNCTUATION.sub(b" ", text).translate(_NORMALIZATION_TABLE).split()
    )
    return hash_windows(hash_words(words), SHINGLE_WORDS)


def _is_in_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    return sorted_hashes.take(sorted_hashes.searchsorted(hashes), mode="clip") == hashes
