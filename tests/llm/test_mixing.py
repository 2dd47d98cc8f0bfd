"""Tests for source mixing: targets against an iterative reference, and schedule balance."""

from collections import Counter, defaultdict

import pytest

from fieldgauge.llm import queries
from fieldgauge.llm.mixing import round_robin_weights, mix_sources, named_weights
from tests.llm.corpus import (
    collect_and_check_passthrough,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_row_counts

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
BLOCK_SIZE = 16

SOURCE_COUNTS = {"B": 5, "a": 150, "￮": 40, "😀": 20, None: 60}
ROWS = [
    (1000 * source_index + doc_index, source, prose(doc_index, 1 + doc_index * 7 % 40))
    for source_index, (source, count) in enumerate(SOURCE_COUNTS.items())
    for doc_index in range(count)
]
ROWS += [ROWS[9]] * 5 + [(None, "a", "no id"), (7, "a", None), (8, "empty", " ")]
ROWS += [(9, "a", prose("long", 3000))]


def compute_expected_targets(source_sizes):
    """Allocate a 150% budget by round-robin weights 3, 1, 2, redistributing excess over 2 epochs."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def check_usage(rows):
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row["size"]
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(source_sizes)
    for row in rows:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 2 * row["size"]
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5


def plan(docs):
    return mix_sources(
        docs, round_robin_weights([3, 1, 2]), budget=1.5, block_words=BLOCK_SIZE
    )


@pytest.fixture(scope="module")
def mix(frame):
    return plan(with_conflicting_columns(frame(DOCUMENT_SCHEMA, ROWS)))


def test_targets_are_met_with_edge_case_rows(mix):
    rows = mix.usage().collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").split())) for doc_id, _, text in ROWS
    )
    assert Counter((row.id, row["size"]) for row in rows) == expected_sizes
    check_usage(rows)


def test_targets_are_met_on_the_corpus(spark, data_dir):
    check_usage(queries.compute_source_mix(spark, data_dir).collect())


def test_slots_are_full_blocks_and_prefixes_preserve_source_proportions(mix):
    slot_sizes, slot_sources = Counter(), {}
    for segment in mix.pieces().orderBy("slot", "offset").collect():
        assert segment.offset == slot_sizes[segment.slot]
        assert slot_sources.setdefault(segment.slot, segment.source) == segment.source
        slot_sizes[segment.slot] += segment.n_words
    total_counts = Counter(slot_sources.values())
    prefix_counts = defaultdict(int)
    assert sum(n_words != BLOCK_SIZE for n_words in slot_sizes.values()) <= len(
        total_counts
    )
    for prefix_length, source in enumerate(slot_sources.values(), 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - prefix_length * n / len(slot_sources)) < 5
            for name, n in total_counts.items()
        )


def test_plan_is_independent_of_row_order_and_partitioning(frame, mix):
    assert collect_row_counts(
        plan(frame(DOCUMENT_SCHEMA, ROWS[::-1]).repartition(3)).pieces()
    ) == collect_row_counts(mix.pieces())


def test_documents_are_intact_and_repeated_according_to_usage(mix):
    expected_counts = Counter()
    for row in mix.usage().filter("size > 0").collect():
        expected_counts[row.id] += int(row.taken / row["size"] + 0.5)
    rows = collect_and_check_passthrough(mix.documents())
    assert Counter(row.doc_id for row in rows) == expected_counts
    assert {row[:3] for row in rows} <= set(ROWS)


def test_caps_excess_budget_and_skips_unweighted_sources(frame):
    docs = frame(DOCUMENT_SCHEMA, [(1, "a", "x y"), (2, "b", "x y z"), (3, None, "x")])
    usage = mix_sources(docs, named_weights({"a": 1}), budget=9, max_epochs=3).usage()
    assert collect_sorted_rows(usage.select("id", "target", "taken")) == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_table(frame):
    empty_mix = plan(frame(DOCUMENT_SCHEMA, []))
    assert empty_mix.usage().collect() == empty_mix.documents().collect() == []
