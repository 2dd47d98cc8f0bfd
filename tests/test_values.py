"""Tests for exact and approximate value profiling and key integrity checks."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from fieldgauge.jobs.summaries import store_and_estimate_cardinality
from fieldgauge.operators import integrity, sketches, values
from tests.support import collect_sorted_rows


def test_count_first_column_values(frame):
    df = frame("t string, other int", [("a,b", 1), ("a,b", 2), ("", 3), (None, 4)])
    assert collect_sorted_rows(values.count_first_column_values(df)) == [
        (None, 1),
        ("", 1),
        ("a,b", 2),
    ]
    assert collect_sorted_rows(
        values.count_first_column_values(df.select("other", "t"))
    ) == [(None, 4)]


def test_count_values_as_strings(frame):
    row = (-1, -1, Decimal("0.50"), date(2025, 1, 2), True)
    df = frame(
        "a int, b int, c decimal(12,2), d date, e boolean", [row, row, (None,) * 5]
    )
    assert collect_sorted_rows(values.count_values_as_strings(df, df.columns)) == [
        ("a", "-1", 2),
        ("b", "-1", 2),
        ("c", "0.50", 2),
        ("d", "2025-01-02", 2),
        ("e", "true", 2),
    ]


def test_top_values_break_ties_by_code_point(frame):
    texts = ["\U0002000b", "ｚ", "", "", None]
    df = frame("t string, never string, n int", [(text, None, 1) for text in texts])
    assert collect_sorted_rows(values.get_top_values(df, limit=2)) == [
        ("t", 1, "", 2, 0.5),
        ("t", 2, "ｚ", 1, 0.25),
    ]
    assert values.get_top_values(df.select("n")).isEmpty()


def test_value_profile(frame):
    rows = [
        (9, "\U0002000b", date(2025, 1, 2), None, 1.0),
        (10, "", None, None, 1.0),
        (-100, "", None, None, 1.0),
    ]
    df = frame("n tinyint, t string, d date, never string, skipped double", rows)
    assert collect_sorted_rows(values.profile_values(df)) == [
        ("d", 1, 1, "2025-01-02", "2025-01-02", 10),
        ("n", 3, 3, "-100", "10", 4),
        ("never", 0, 0, None, None, None),
        ("t", 3, 2, "", "\U0002000b", 1),
    ]
    empty_profile_df = values.profile_values(df.select("n").limit(0))
    assert collect_sorted_rows(empty_profile_df) == [("n", 0, 0, None, None, None)]


def test_count_text_patterns(frame):
    df = frame("t string", ["INV-042", "b-913", "é 1", "", None, "٣"])
    assert collect_sorted_rows(values.count_text_patterns(df, ["t"])) == [
        ("t", "", 1, ""),
        ("t", "a-999", 2, "INV-042"),
        ("t", "é 9", 1, "é 1"),
        ("t", "٣", 1, "٣"),
    ]


def test_duplicate_summary(frame):
    rows = [
        (None, math.nan, ["a", None]),
        (None, math.nan, ["a", None]),
        (1, 0.0, ["a", None]),
        (1, 0.0, [None, "a"]),
        (2, None, None),
    ]
    df = frame("key int, number double, list array<string>", rows)
    assert collect_sorted_rows(integrity.summarize_duplicates(df, ["key"])) == [
        (5, 4, 3, 1)
    ]
    assert collect_sorted_rows(
        integrity.summarize_duplicates(df.limit(0), ["key"])
    ) == [(0, 0, 0, 0)]


def test_foreign_key_summary(frame):
    child_df = frame("k int", [1, 1, 2, 2, 3, None])
    parent_df = frame("id bigint", [1, 1, 9, None])
    assert collect_sorted_rows(
        integrity.summarize_foreign_key(child_df, "k", parent_df, "id")
    ) == [(6, 1, 2, 3, 2)]
    assert collect_sorted_rows(
        integrity.summarize_foreign_key(child_df.limit(0), "k", parent_df, "id")
    ) == [(0,) * 5]


def test_distinct_estimates_for_high_cardinality_constant_and_null_columns(
    spark, tmp_path
):
    df = spark.range(400_000).selectExpr(
        "if(id < 200000, '20250101', '20250201') AS pt",
        "id % 300000 AS many",
        "'' AS blank",
        "CAST(NULL AS string) AS never",
    )

    def collect_estimates(input_df):
        estimates_df = store_and_estimate_cardinality(
            input_df, df.columns[1:], "pt", str(tmp_path / "s")
        )
        return {
            (row.period, row.column_name): row.distinct_est
            for row in estimates_df.collect()
        }

    estimates = collect_estimates(df)
    assert estimates["202502", "many"] == pytest.approx(200_000, rel=0.05)
    assert estimates["all", "many"] == pytest.approx(300_000, rel=0.05)
    assert (estimates["all", "blank"], estimates["all", "never"]) == (1, 0)
    assert collect_estimates(df.limit(0)) == {
        ("all", name): 0 for name in df.columns[1:]
    }


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(1, 1_000_001, numPartitions=16).selectExpr(
        "id",
        "element_at(array(double('NaN'), double('-inf'), NULL), int(id % 3) + 1) AS unusable",
    )
    rows = collect_sorted_rows(sketches.estimate_quantiles(df, df.columns))
    assert [row[:3] for row in rows] == [
        ("id", p, 1_000_000) for p in (1, 25, 50, 75, 99)
    ]
    assert all(
        abs(value - 10_000 * percentile) <= 1001 for _, percentile, _, value in rows
    )
    assert sketches.estimate_quantiles(df.limit(0), ["id"]).isEmpty()


def test_frequent_values_when_input_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id % 1000 = 0 THEN '' WHEN id % 2500 = 1 THEN 'rare' ELSE string(id) END"
    words_df = spark.range(1_000_000, numPartitions=16).selectExpr(
        f"{word_expr} AS word"
    )
    ((value, estimated_count),) = sketches.find_frequent_values(
        words_df, "word", Fraction(1, 1000)
    ).collect()
    assert value == ""
    assert 1000 <= estimated_count <= 1500
    assert sketches.find_frequent_values(
        words_df.limit(0), "word", Fraction(1, 1000)
    ).isEmpty()
