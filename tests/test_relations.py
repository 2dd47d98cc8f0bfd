"""Tests for functional dependencies, value overlap across tables, and row validation rules."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from fieldgauge.jobs.validity import (
    InvalidRuleError,
    ValidationRule,
    publish_validity_report,
)
from fieldgauge.operators import relations
from fieldgauge.operators.relations import dependencies, find_value_overlaps
from fieldgauge.session import temporary_settings
from fieldgauge.sources.tables import list_tables
from fieldgauge.workspace import new_database
from tests.support import collect_plan_metrics, collect_sorted_rows


def brute_force_dependencies(rows):
    """Compute the expected functional dependency statistics for four columns named a to d."""
    expected = []
    for determinant, dependent in permutations(range(4), 2):
        value_counts = defaultdict(Counter)
        for row in rows:
            if None not in (row[determinant], row[dependent]):
                value_counts[row[determinant]][row[dependent]] += 1
        non_null_count = sum(counts.total() for counts in value_counts.values())
        consistent_count = sum(max(counts.values()) for counts in value_counts.values())
        fillable_count = sum(
            row[dependent] is None and len(value_counts.get(row[determinant], ())) == 1
            for row in rows
        )
        expected.append(
            (
                "abcd"[determinant],
                "abcd"[dependent],
                non_null_count,
                len(value_counts),
                non_null_count - consistent_count,
                fillable_count,
            )
        )
    return expected


def test_dependencies(frame):
    rows = [
        (0.0, "a"),
        (-0.0, "a"),
        (0.0, None),
        (None, "a"),
        (None, None),
        (1.0, None),
    ]
    rows += [(math.nan, "b"), (math.nan, "b"), (math.nan, "B"), (math.nan, None)]
    df = frame("count double, `a.b` string", rows)
    assert collect_sorted_rows(dependencies(df)) == [
        ("a.b", "count", 5, 3, 0, 1),
        ("count", "a.b", 5, 2, 1, 1),
    ]
    assert {row[2:] for row in collect_sorted_rows(dependencies(df.limit(0)))} == {
        (0, 0, 0, 0)
    }
    assert dependencies(df.select("count")).isEmpty()


def test_arrays_with_different_null_positions_are_distinct(frame):
    df = frame("id int, tags array<string>", [(1, ["a", None]), (1, [None, "a"])])
    assert collect_sorted_rows(dependencies(df))[0] == ("id", "tags", 2, 1, 1, 0)


@pytest.mark.parametrize("task_pairs", [relations.TASK_PAIRS, 300])
def test_skewed_values_match_brute_force(frame, monkeypatch, task_pairs):
    monkeypatch.setattr(relations, "TASK_PAIRS", task_pairs)
    rng = random.Random(0)
    rows = [
        (
            rng.randrange(300),
            rng.choice([None, rng.randrange(40), *[7] * 4]),
            rng.choice([None, "", "x" * rng.randrange(13, 19) + rng.choice("aA é")]),
            rng.choice([None, 0.0, -0.0, rng.randrange(99) / 4]),
        )
        for _ in range(600)
    ]
    rows += rows[:50]
    expected = brute_force_dependencies(rows)
    assert (
        collect_sorted_rows(
            dependencies(frame("a int, b long, c string, d double", rows))
        )
        == expected
    )


def test_mixed_value_frequencies_with_duplicate_rows_match_brute_force(frame):
    rng = random.Random(1)

    def sample_value(row_id):
        return rng.choice([None, -row_id, rng.randrange(3), rng.randrange(10, 90)])

    rows = [tuple(sample_value(row_id) for _ in range(4)) for row_id in range(1, 800)]
    # Frequent determinant values with null dependents and a single non-null dependent value,
    # which is unique, infrequently repeated or frequent.
    rows += [(100, None, -row_id, None) for row_id in range(1000, 1050)] + [
        (100, -999, None, 11)
    ]
    rows += [
        (-row_id, None, 0 if row_id % 2 else None, 101) for row_id in range(1000, 1050)
    ]
    rows += rows[::3] + rows[::7] + [(None,) * 4] * 2
    assert collect_sorted_rows(
        dependencies(frame("a int, b int, c int, d int", rows))
    ) == brute_force_dependencies(rows)


def test_rows_are_not_shuffled_for_unique_or_frequent_values(spark):
    column_exprs = [f"id + {n} AS unique{n}" for n in range(4)]
    column_exprs += [f"id % {n + 2} AS common{n}" for n in range(8)]
    df = spark.range(0, 4000, 1, 1).selectExpr(*column_exprs)
    shuffle_bytes = collect_plan_metrics(
        lambda: dependencies(df), "Exchange", "dataSize"
    )
    table_bytes = 4000 * 8 * len(column_exprs)
    assert 0 < sum(shuffle_bytes) < len(column_exprs) * table_bytes


def test_frequent_values_respect_broadcast_threshold(spark):
    df = spark.range(500).selectExpr("id", "0 AS constant")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_plan_metrics(
                lambda: dependencies(df), "BroadcastExchange", "dataSize"
            )
            == []
        )


def test_rows_are_shuffled_per_column_not_per_column_pair(spark):
    df = spark.range(2000).selectExpr(*[f"id + {n} AS c{n}" for n in range(12)])
    shuffle_records = collect_plan_metrics(
        lambda: dependencies(df), "Exchange", "shuffleRecordsWritten"
    )
    assert 0 < sum(shuffle_records) < 3 * 12 * 2000


def test_find_value_overlaps(frame):
    tables = {
        "orders": frame("buyer int, note string", [(1, "2"), (1, ""), (None, "X")]),
        "buyers": frame("id bigint, name string", [(1, "x"), (2, "")]),
        "rates": frame("rate double", [1.0]),
    }
    assert collect_sorted_rows(find_value_overlaps(tables)) == [
        ("buyers", "id", "orders", "buyer", 2, 1, 1, 0.5, False),
        ("buyers", "name", "orders", "note", 2, 3, 1, 0.5, True),
        ("orders", "buyer", "buyers", "id", 1, 2, 1, 1.0, True),
        ("orders", "note", "buyers", "name", 3, 2, 1, 1 / 3, True),
    ]


def test_validity_report_counts_violations_and_stores_invalid_rows(spark, frame):
    tables = {
        "people": frame(
            "age int, broken_rules string", [(-1, "a"), (4, "b"), (5, ""), (None, "")]
        ),
        "vacant": frame("age int", []),
    }
    rules = [
        ValidationRule("people", "sign", "age >= 0"),
        ValidationRule("people", "even", "age % 2 = 0"),
    ]
    rules.append(ValidationRule("vacant", "sign", "age >= 0"))
    target_db = new_database(spark, "rules")
    for _ in range(2):
        assert collect_sorted_rows(
            publish_validity_report(tables, rules, target_db)
        ) == [
            ("people", "even", 4, 1, 1, 2, 1 / 3),
            ("people", "sign", 4, 1, 2, 1, 2 / 3),
            ("vacant", "sign", 0, 0, 0, 0, None),
        ]
    invalid_df = spark.table(f"{target_db}.people_offenders")
    assert collect_sorted_rows(invalid_df) == [
        (-1, "a", ["sign", "even"]),
        (5, "", ["even"]),
    ]


@pytest.mark.parametrize(
    "condition", ["age >", "nowhere > 0", "age + 1", "max(age) > 0"]
)
def test_invalid_rule_fails_job_before_any_write(spark, frame, condition):
    target_db = new_database(spark, "rules")
    rules = [ValidationRule("t", "good", "age > 0")]
    with pytest.raises(InvalidRuleError, match="rule bad on t"):
        publish_validity_report(
            {"t": frame("age int", [0])},
            [*rules, ValidationRule("t", "bad", condition)],
            target_db,
        )
    assert list_tables(spark, target_db) == []
