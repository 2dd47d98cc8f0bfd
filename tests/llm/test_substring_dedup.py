"""Tests for paragraph and passage deduplication, checked against brute force."""

import random
from functools import partial

import numpy as np
import pytest

from fieldgauge.llm import queries
from fieldgauge.llm.documents import select_keyed_texts
from fieldgauge.llm.hashing import MinHashBanding
from fieldgauge.llm.passages import repeated_passages
from fieldgauge.llm.substring_dedup import BAND_ROWS, remove_repeated_text
from fieldgauge.plans.warehouse import read_table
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
from tests.support import collect_plan_metrics


def brute_force_removed_positions(texts, width):
    """Return the word positions that should be removed from each text."""
    removed_positions = [set() for _ in texts]
    first_seen = {}
    paragraphs = {}
    for doc_id, text in enumerate(texts):
        tokens, end = text.lower().split(), 0
        for start in range(len(tokens) - width + 1):
            if (
                first_seen.setdefault(tuple(tokens[start : start + width]), doc_id)
                < doc_id
            ):
                removed_positions[doc_id].update(range(start, start + width))
        for line in text.split("\n"):
            start, end = end, end + len(line.split())
            if end - start >= width:
                paragraphs[doc_id, start, end] = shingles(line, 5)
    for (doc_id, start, end), (first_doc_id, *_) in components(
        paragraphs, "0.8"
    ).items():
        if first_doc_id < doc_id:
            removed_positions[doc_id].update(range(start, end))
    return removed_positions


def make_overlapping_texts(seed):
    """Build a text from unique words, shared excerpts, near-duplicate paragraphs and line breaks."""
    rng, parts = random.Random(seed), []
    for segment in range(4):
        excerpt = words(rng.randrange(12), 160)[rng.randrange(80) :][
            : rng.randint(45, 80)
        ]
        excerpt[rng.randrange(len(excerpt))] += rng.choice(["", "\n"])
        near_duplicate = replace_words(
            prose(f"p{rng.randrange(9)}", 70), f"{seed}-{segment}", rng.randint(0, 2)
        )
        parts += [prose((seed, segment), rng.randrange(30))]
        parts += [
            rng.choice(
                [" ".join(excerpt), f"\n{near_duplicate}\n", "la " * rng.randrange(60)]
            )
        ]
    return " ".join(parts)


@pytest.mark.parametrize("width", [50, 9])
def test_matches_brute_force(frame, width):
    texts = [make_overlapping_texts(seed) for seed in range(70)]
    expected = brute_force_removed_positions(texts, width)
    rows = remove_repeated_text(
        frame(TEXT_SCHEMA, enumerate(texts)), min_words=width
    ).collect()
    assert len(rows) == len(texts) and not expected[0] and sum(map(bool, expected)) > 30
    for row in rows:
        removed_positions = expected[row.doc_id]
        assert {
            start + offset for start, count in row.removed for offset in range(count)
        } == removed_positions
        assert row.n_removed_words == len(removed_positions)
        retained_words = [
            word
            for position, word in enumerate(row.text.split())
            if position not in removed_positions
        ]
        assert row.clean_text.split() == retained_words


def test_common_passage_avoids_per_window_join(spark, frame):
    # Each text has one more window than the previous one, so its final span is always new.
    passage = words("common", 90)
    docs = frame(TEXT_SCHEMA, [(end, " ".join(passage[:end])) for end in range(50, 91)])
    with ScratchSpace(spark, "test") as scratch:
        job = partial(
            repeated_passages, select_keyed_texts(docs, "doc_id", "text"), 50, scratch
        )
        assert (
            max(collect_plan_metrics(job, ".*Join.*", "numOutputRows"))
            < 4 * docs.count()
        )
        covered = {
            (key.id, position)
            for key, *span in job().collect()
            for position in range(*span)
        }
    assert covered == {
        (end, position) for end in range(51, 91) for position in range(end - 1)
    }


def test_thresholds_whitespace_and_edge_case_rows(frame):
    passage = prose("passage", 50)
    long_text = prose("long", 100_000)
    short_passage = passage.rpartition(" ")[0]
    paragraph = words("paragraph", 80)
    near_duplicate = " ".join([*paragraph[:40], "other", *paragraph[41:]])
    first_text = f"{passage}\n{' '.join(paragraph)}\n{passage}"
    prefix = prose("before", 30)
    suffix = prose("after", 30)
    rows = [
        (1, first_text, first_text),
        (1, first_text, first_text),
        (
            2,
            f"{prefix} {passage.upper()}\nc\t{passage} {suffix} ",
            f"{prefix}\nc\t{suffix} ",
        ),
        (3, f"{prose(3, 40)} {short_passage}", f"{prose(3, 40)} {short_passage}"),
        (3, f"über\n{near_duplicate}\nend", "über\nend"),
        (4, f" {passage} ", ""),
        (4, f" {passage} ", ""),
        (5, None, None),
        (6, "", ""),
        (None, long_text, long_text),
        (7, f"new\n{long_text}", "new"),
    ]
    docs = with_conflicting_columns(frame(f"{TEXT_SCHEMA}, expected string", rows))
    cleaned = collect_and_check_passthrough(remove_repeated_text(docs))
    assert len(cleaned) == len(rows)
    assert [row.doc_id for row in cleaned if row.clean_text != row.expected] == []


def test_removes_all_repeated_passages_from_corpus(spark, data_dir):
    originals = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    first_seen, n_unchanged = {}, 0
    for row in sorted(queries.deduplicate_passages(spark, data_dir).collect()):
        removed_positions = {
            start + offset for start, count in row.removed for offset in range(count)
        }
        tokens = originals[row.doc_id].split()
        for start in range(len(tokens) - 49):
            if (
                first_seen.setdefault(
                    hash(tuple(tokens[start : start + 50])), row.doc_id
                )
                < row.doc_id
            ):
                assert removed_positions.issuperset(range(start, start + 50))
        assert (row.text == originals[row.doc_id]) == (not removed_positions)
        n_unchanged += not removed_positions
    assert len(originals) / 2 < n_unchanged < len(originals)


def test_band_collision_rate_meets_target_recall():
    banding = MinHashBanding(0.8, 0.999, BAND_ROWS)
    rng = np.random.default_rng(0)
    hash_sets = rng.integers(2**64, size=(5000, 100), dtype=np.uint64)
    hits = [
        (banding.keys(hashes[:90]) == banding.keys(hashes[10:])).any()
        for hashes in hash_sets
    ]
    assert banding.collision_probability(0.8) >= 0.999 and np.mean(hits) >= 0.998


def test_empty_table(frame):
    assert remove_repeated_text(frame(TEXT_SCHEMA, [])).collect() == []
