"""Tests for fill counts across tables, partitions, entities and nested columns."""

import math
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit, nullif

from fieldgauge.frames import prepend_literal_columns
from fieldgauge.jobs.summaries import store_and_roll_up_shards
from fieldgauge.operators import entities, fill, fill_trends
from fieldgauge.operators.arrivals import summarize_late_arrivals
from fieldgauge.operators.footers import footer_fill_counts
from tests.support import get_executed_plan, collect_sorted_rows, collect_row_counts


def test_only_null_counts_as_missing(spark):
    df = spark.createDataFrame(
        [("", math.nan, [], (None,), {}), (None, None, None, None, None)],
        "text string, number double, list array<int>, struct struct<a: int>, map map<int, int>",
    )
    assert [
        tuple(row) for row in fill.profile_nulls(df).orderBy("field_sort").collect()
    ] == [(name, position, 2, 1, 1, 0.5) for position, name in enumerate(df.columns)]


def test_empty_table_has_fill_rate_of_one(frame):
    assert collect_sorted_rows(fill.profile_nulls(frame("a int", []))) == [
        ("a", 0, 0, 0, 0, 1.0)
    ]


def test_no_columns_to_profile_returns_empty_result(frame):
    counts_df = fill.fill_counts(frame("a int", [1]), [])
    assert counts_df.dtypes[1:] == [("total_num", "bigint"), ("unempty_num", "bigint")]
    assert counts_df.isEmpty()
    assert fill.profile_effective_fill(frame("a int", [1])).isEmpty()
    assert fill.profile_nested_fill(frame("a int", [1])).isEmpty()


def test_column_names_with_special_characters_or_collisions(spark):
    column_names = [
        "a.b",
        "x`y",
        "two words",
        "total_num",
        "column_name",
        "{0}",
        "名",
        "it's",
        "${x}",
    ]
    df = spark.range(3).select(
        *[nullif("id", lit(0)).alias(name) for name in column_names]
    )
    assert collect_sorted_rows(fill.fill_counts(df)) == [
        (name, 3, 2) for name in sorted(column_names)
    ]


def test_wide_table(spark):
    df = spark.range(300).selectExpr(
        "id % 2 AS half", *[f"if(id < {k}, 1, NULL) AS c{k}" for k in range(250)]
    )
    assert collect_row_counts(fill.fill_counts(df, by=["half"])) == Counter(
        (half, f"c{k}", 150, len(range(half, k, 2)))
        for half in (0, 1)
        for k in range(250)
    )


def test_effective_fill_excludes_blanks_and_placeholders(frame):
    placeholders = ["NULL", " None ", "n/A", "UNKNOWN", "-", "\\N", "\\n"]
    valid_values = ["x", "\t", "null\n", "--", "un\N{KELVIN SIGN}nown", "\n"]
    df = frame("t string", [None, "", "  ", *placeholders, *valid_values])
    assert collect_sorted_rows(fill.profile_effective_fill(df)) == [
        ("t", 16, 1, 2, 7, 6, 6 / 16)
    ]
    assert collect_sorted_rows(fill.profile_effective_fill(df, ["it's", "X"])) == [
        ("t", 16, 1, 2, 1, 12, 12 / 16)
    ]
    assert collect_sorted_rows(fill.profile_effective_fill(df.limit(0))) == [
        ("t", 0, 0, 0, 0, 0, 1.0)
    ]


def test_nested_fill_profiles_every_level(spark):
    df = spark.createDataFrame(
        [([([1, None],), (None,), None], {"k": None}), ([], None), (None, None)],
        "items array<struct<parts: array<int>>>, extra map<string, int>",
    )
    assert [row[:3] for row in collect_sorted_rows(fill.profile_nested_fill(df))] == [
        ("extra", 3, 1),
        ("extra{}", 1, 0),
        ("items", 3, 2),
        ("items[]", 3, 2),
        ("items[].parts", 2, 1),
        ("items[].parts[]", 2, 1),
    ]
    assert {row[1:] for row in fill.profile_nested_fill(df.limit(0)).collect()} == {
        (0, 0, 1.0)
    }


def test_sampling_is_deterministic_per_seed(spark):
    df = spark.range(2000).selectExpr("nullif(id % 3, 0) AS a")
    baseline_rows, same_seed_rows, other_seed_rows = (
        collect_sorted_rows(fill.estimate_fill_rates(df, ["a"], 0.5, seed))
        for seed in (1, 1, 99)
    )
    assert baseline_rows == same_seed_rows != other_seed_rows
    assert collect_sorted_rows(fill.estimate_fill_rates(df, ["a"], 0.0, 1)) == [
        ("a", 0, 0, None)
    ]


def test_fill_drop_threshold_is_inclusive(frame):
    scale = 10**12
    counts_df = frame(
        "pt string, column_name string, total_num bigint, unempty_num bigint",
        [
            ("1", "edge", 10 * scale, 3 * scale),
            ("2", "edge", 10 * scale, scale),
            ("1", "short", 10 * scale, 3 * scale),
            ("2", "short", 10 * scale, scale + 1),
        ],
    )
    assert collect_sorted_rows(fill_trends.detect_fill_drops(counts_df, "pt")) == [
        ("2", "edge", 10 * scale, 0.1, 0.3)
    ]


def test_fill_drop_lookback_is_seven_partitions(frame):
    daily_counts = [
        (str(day), "a", 1000 if day == 0 else 1, 1000 if day == 0 else 0)
        for day in range(10)
    ]
    counts_df = frame(
        "pt string, column_name string, total_num bigint, unempty_num bigint",
        daily_counts,
    )
    assert [
        row[0]
        for row in collect_sorted_rows(fill_trends.detect_fill_drops(counts_df, "pt"))
    ] == list("1234567")


def test_shard_rollup_is_weighted_by_row_count(frame, tmp_path):
    rows = [
        ("20250101", None, 1),
        *[("20250101", "am", None)] * 3,
        ("20250201", "am", 1),
    ]
    df = frame("pt string, hf string, a int", rows)
    assert collect_sorted_rows(
        store_and_roll_up_shards(df, "pt", "hf", str(tmp_path / "counts"))
    ) == [
        ("month", "202501", "a", 2, 4, 1, 0.25),
        ("month", "202502", "a", 1, 1, 1, 1.0),
        ("table", "all", "a", 3, 5, 2, 0.4),
    ]
    empty_rollup_df = store_and_roll_up_shards(
        df.limit(0), "pt", "hf", str(tmp_path / "counts")
    )
    assert collect_sorted_rows(empty_rollup_df) == [("table", "all", "a", 0, 0, 0, 1.0)]


def test_fill_by_owner(frame):
    rows = [
        (1, 7, "", None),
        (1, 7, None, None),
        (1, 8, None, None),
        (None, 9, None, None),
    ]
    df = frame("owner int, item int, b string, a string", rows)
    assert collect_sorted_rows(
        entities.fill_by_owner(df, "owner", "item", ["a", "b"])
    ) == [
        (None, 1, 1, 0.0, "a,b"),
        (1, 3, 2, 1 / 6, "a"),
    ]


def test_current_version_fill(frame):
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 1, 2)
    df = frame(
        "id int, version int, at timestamp_ntz, a int, b int",
        [
            (1, 2, earlier_ts, 1, None),
            (1, 2, earlier_ts, None, None),
            (1, None, later_ts, 1, 1),
            (2, None, earlier_ts, 1, None),
            (2, None, later_ts, None, None),
        ],
    )
    counts_df = entities.current_version_fill(
        df, "id", ["version", "at"], ["version", "a", "b"]
    )
    assert collect_sorted_rows(counts_df) == [
        ("a", 2, 1, 1),
        ("b", 2, 0, 1),
        ("version", 2, 1, 0),
    ]
    zero_counts_df = entities.current_version_fill(
        df.limit(0), "id", ["version"], ["a"]
    )
    assert collect_sorted_rows(zero_counts_df) == [("a", 0, 0, 0)]


def test_current_version_fill_with_multiword_bitmask(spark):
    column_exprs = [f"if(id = {k % 3}, 1, NULL) AS c{k}" for k in range(70)]
    df = spark.range(2).selectExpr("0 AS key", "id", *column_exprs)
    counts_df = entities.current_version_fill(df, "key", ["id"], df.columns[2:])
    assert collect_row_counts(counts_df) == Counter(
        (f"c{k}", 1, k % 3 == 1, k % 3 == 0) for k in range(70)
    )


def test_fill_drop_is_attributed_to_top_contributing_source(frame):
    rows = [
        ("1", "big", 90, 90),
        ("1", "poor", 10, 0),
        ("2", "big", 90, 60),
        ("2", "poor", 50, 0),
        ("3", "big", 10, 10),
        ("3", None, 80, 0),
    ]
    counts_df = frame(
        "pt string, source string, total_num bigint, unempty_num bigint", rows
    )
    causes_df = fill_trends.attribute_fill_drops(
        prepend_literal_columns(counts_df, column_name="a"), "pt", "source"
    )
    lost_counts_df = causes_df.select("pt", "source", "lost_num")
    assert collect_sorted_rows(lost_counts_df) == [("2", "poor", 45), ("3", None, 50)]


def test_mix_shift_is_attributed_to_low_fill_source(frame):
    rows = [
        ("1", "all", 90, 90),
        ("1", "poor", 10, 1),
        ("2", "all", 10, 10),
        ("2", "poor", 90, 9),
    ]
    counts_df = frame(
        "pt string, source string, total_num bigint, unempty_num bigint", rows
    )
    causes_df = fill_trends.attribute_fill_drops(
        prepend_literal_columns(counts_df, column_name="a"), "pt", "source"
    )
    assert collect_sorted_rows(causes_df.select("pt", "source", "rate_change")) == [
        ("2", "poor", 0)
    ]


def test_compare_fill_reports(frame):
    def build_report(**counts_by_column):
        schema = "table_name string, column_name string, unempty_num bigint, total_num bigint"
        return frame(
            schema, [("t", name, *counts) for name, counts in counts_by_column.items()]
        )

    before_df = build_report(gone=(1, 2), down=(30, 100), up=(1, 2), level=(500, 1000))
    after_df = build_report(new=(1, 4), down=(29, 100), up=(0, 0), level=(509, 1000))
    assert collect_sorted_rows(
        fill_trends.compare_fill_reports(before_df, after_df).drop("table_name")
    ) == [
        ("down", 0.3, 0.29, "emptier"),
        ("gone", 0.5, None, "vanished"),
        ("new", None, 0.25, "appeared"),
        ("up", 0.5, 1.0, "fuller"),
    ]


def test_coalesce_latest_values(frame):
    rows = [
        (1, None, "z", "old"),
        (1, 1, "b", None),
        (1, 1, "a", None),
        (1, 2, None, None),
    ]
    rows += [(1, 2, "N/A", "  ")]
    df = frame("id int, version int, a string, b string", [*rows, (2, 1, None, "")])
    latest_df = entities.coalesce_latest_values(
        df, "id", ["version"], ["version", "a", "b"]
    )
    assert collect_sorted_rows(latest_df) == [(1, 2, "b", "old"), (2, 1, None, None)]


def test_summarize_late_arrivals(frame):
    load_times = [datetime(2025, 1, 1, 23)] * 98 + [
        datetime(2025, 1, 3),
        datetime(2025, 1, 9),
    ]
    invalid_date_rows = [(day, load_times[0]) for day in ("20250230", "2025", "")]
    df = frame(
        "pt string, at timestamp_ntz",
        [*[("20250101", loaded_at) for loaded_at in load_times], *invalid_date_rows],
    )
    assert collect_sorted_rows(summarize_late_arrivals(df, "pt", "at")) == [
        ("", 1, 0, None, None),
        ("2025", 1, 0, None, None),
        ("20250101", 100, 2, 2, 8),
        ("20250230", 1, 0, None, None),
    ]


def test_aggregate_pushdown_requires_footer_statistics_in_every_file(spark, tmp_path):
    def write_partition(day, columns, **options):
        partition_dir = tmp_path / f"pt={day}"
        partition_dir.mkdir()
        pq.write_table(
            pa.table(columns),
            partition_dir / "rows.parquet",
            row_group_size=2,
            **options,
        )

    struct_values = [{"a": None}, None, {"a": 1}]
    columns = {
        "s": struct_values,
        "a": [1, None, 3],
        "bare": [None, None, ""],
        "list": [[], None, [1]],
    }
    columns["pt"] = [None, "overridden by the folder", None]
    columns["late"] = [None, None, None]
    schema = pa.table(columns).schema.set(5, pa.field("late", pa.int64()))
    write_partition("one é+%", pa.table(columns, schema))
    write_partition("two", pa.table(columns, schema))

    def verify_counts_and_detect_pushdown(predicate=None):
        df = spark.read.parquet(str(tmp_path)).filter(predicate or "true")
        counts_df = footer_fill_counts(spark, str(tmp_path), where=predicate)
        assert collect_sorted_rows(counts_df) == collect_sorted_rows(
            fill.fill_counts(df)
        )
        return (
            "PushedAggregation: [COUNT(*), COUNT(a), COUNT(bare)"
            in get_executed_plan(counts_df)
        )

    assert verify_counts_and_detect_pushdown()
    assert not verify_counts_and_detect_pushdown("a > 1")
    write_partition(
        "three",
        pa.table(columns, schema).select([5, 4, 3, 2, 1, 0]),
        write_statistics=["a"],
    )
    assert not verify_counts_and_detect_pushdown()
