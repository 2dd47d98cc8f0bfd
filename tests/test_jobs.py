"""Tests for the counting, loading and merging jobs, including input validation."""

import json
import math
import time
from collections import Counter
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from fieldgauge.jobs import counting, loading, merging
from fieldgauge.operators.people import (
    PEOPLE_LINE_FORMAT,
    count_rejects,
    summarize_scores,
)
from fieldgauge.operators.words import count_words_in_texts, get_top_words
from fieldgauge.sources.files import append_files, read_files
from fieldgauge.sources.tables import ManagedTable
from fieldgauge.workspace import new_database
from tests.support import collect_sorted_rows, collect_row_counts

# Synthetic person records, both valid and deliberately malformed.
GOOD_LINES = {
    "ann 7": ("ann", 7),
    "bo +7 more fields": ("bo", 7),
    "cy 00000000000000000000007": ("cy", 7),
    " -2147483648": ("", -(2**31)),
}
BAD_LINES = {
    "no_age": ["", "di", "di  7", "di\t7"],
    "bad_age": ["ed 7.0", "ed ٧", "ed +", "ed 7\t1", "ed 7 "],
    "overflow": ["flo 2147483648", f"flo {'9' * 60}"],
}
ALL_BAD_LINES = [line for lines in BAD_LINES.values() for line in lines]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "text"])
def test_count_words_is_idempotent(spark, frame, tmp_path, file_format):
    source_dir = str(tmp_path / "in")
    target_dir = str(tmp_path / "out")
    append_files(
        frame("line string", ["a,b,,", ",a", ",,", "", "(a, A"]),
        source_dir,
        file_format,
    )
    expected = [("", 2), (" A", 1), ("(a", 1), ("a", 2), ("b", 1)]
    if file_format == "text":
        expected = sorted((f"({word},{count})",) for word, count in expected)
    for _ in range(2):
        assert (
            collect_sorted_rows(
                counting.count_words(spark, source_dir, target_dir, file_format)
            )
            == expected
        )


def test_count_words_in_memory(spark):
    texts = ["hello", "world,hello", None, "next"]
    assert collect_sorted_rows(count_words_in_texts(spark, texts)) == [
        ("hello", 2),
        ("next", 1),
        ("world", 1),
    ]
    assert count_words_in_texts(spark, []).isEmpty()


def test_top_words(frame):
    day = date(2025, 1, 1)
    lines_df = frame(
        "day date, line string", [(day, "b,b,b,a"), (day, "b,c,a,c"), (day, None)]
    )
    top_words_df = get_top_words(lines_df, "line", col("day"), limit=2)
    assert collect_sorted_rows(top_words_df) == [
        (day, 1, "b", 4, 2),
        (day, 2, "a", 2, 2),
    ]


def test_count_values_returns_empty_result_for_missing_folder(spark, tmp_path):
    counts_df = counting.count_values(spark, str(tmp_path / "missing"), "orc")
    assert (counts_df.dtypes, counts_df.count()) == (
        [("value", "string"), ("count", "bigint")],
        0,
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_load_people(spark, frame, tmp_path, file_format):
    clean_dir, dirty_dir, target_dir, quarantine_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    append_files(frame("line string", list(GOOD_LINES)), clean_dir, "text")
    append_files(frame("line string", [*GOOD_LINES, *ALL_BAD_LINES]), dirty_dir, "text")
    expected_per_load = Counter(GOOD_LINES.values())
    load = partial(
        loading.load_delimited,
        spark,
        target=target_dir,
        line_format=PEOPLE_LINE_FORMAT,
        file_format=file_format,
    )

    assert collect_row_counts(load(clean_dir)) == expected_per_load
    with pytest.raises(loading.BadLineError):
        load(dirty_dir)
    assert (
        collect_row_counts(read_files(spark, target_dir, file_format))
        == expected_per_load
    )
    assert (
        collect_row_counts(load(dirty_dir, quarantine=quarantine_dir))
        == expected_per_load + expected_per_load
    )
    assert collect_row_counts(spark.read.text(quarantine_dir)) == Counter(
        (line,) for line in ALL_BAD_LINES
    )
    assert (
        read_files(spark, target_dir, file_format).schema.toDDL()
        == "name STRING,age INT"
    )


def test_reject_counts(frame):
    rows = [
        ("mixed", *numbered_line)
        for numbered_line in enumerate([*GOOD_LINES, *ALL_BAD_LINES])
    ]
    lines_df = frame(
        "file_name string, line_id bigint, line string", [*rows, ("clean", 99, "a 1")]
    )
    assert collect_sorted_rows(count_rejects(lines_df)) == [
        ("clean", 1, 1, 0, 0, 0, None),
        ("mixed", len(rows), 4, *map(len, BAD_LINES.values()), 4),
    ]


def test_score_summary(frame):
    people_df = frame("name string", ["maß", "MASS", "", "solo"])
    scores_df = frame(
        "score_id int, name string, score double",
        [
            (1, "Mass", 1.0),
            (1, "Mass", 1.0),
            (2, "maß", 4.0),
            (3, None, 9.0),
            (4, "solo", math.nan),
        ],
    )
    assert collect_sorted_rows(summarize_scores(people_df, scores_df)) == [
        ("", 1, 1, 9.0),
        ("MASS", 2, 2, 2.5),
        ("SOLO", 1, 0, None),
    ]


def test_staging_reload_in_every_cache_mode(spark, frame):
    database = new_database(spark, "staging")
    staging_table, holding_table = (
        ManagedTable(spark, database, name) for name in ("staging", "holding")
    )
    first_batch_df = frame("id int, amount int", [(1, None), (2, 5)])
    batches = [first_batch_df, first_batch_df.filter("id = 1")]
    for cache_mode in (None, "eager", "lazy"):
        audit_df = loading.reload_staging_table(
            staging_table, holding_table, batches, expr("id = 1"), "amount", cache_mode
        )
        assert collect_sorted_rows(audit_df) == [
            (1, "create", 0, 0),
            (2, "append", 2, 1),
            (3, "append", 3, 2),
            (4, "truncate", 0, 0),
            (5, "reload", 2, 2),
        ]
        assert not spark.catalog.isCached(staging_table.identifier)


def test_late_arriving_rows_are_merged_exactly_once(frame, tmp_path):
    batches = {1: [("d1", 1)], 2: [("d1", None), ("d2", 1)], 3: []}
    for batch_id in (1, 2, 1, 3, 2):
        batch_df = frame("pt string, a int", batches[batch_id])
        merged_df = merging.merge_fill_counts(
            batch_df, batch_id, str(tmp_path), "pt", ["a"]
        )
    assert collect_sorted_rows(merged_df) == [
        ("d1", "a", 2, 1, 2),
        ("d2", "a", 1, 1, 2),
    ]


def test_failed_word_merge_preserves_existing_counts(frame, tmp_path):
    folder = str(tmp_path)
    next_batch_df = frame("line string", ["b,c"])
    initial_counts_df = merging.merge_word_counts(
        frame("line string", ["a,b,a"]), "first", folder
    )
    with pytest.raises(Exception, match="lost disk"):
        merging.merge_word_counts(
            next_batch_df.filter("raise_error('lost disk') IS NULL"), "later", folder
        )
    assert collect_sorted_rows(
        merging.merge_word_counts(next_batch_df, "first", folder)
    ) == collect_sorted_rows(initial_counts_df)
    merged_df = merging.merge_word_counts(next_batch_df, "later", folder)
    assert collect_sorted_rows(merged_df) == [("a", 2, 0), ("b", 2, 1), ("c", 1, 1)]


def test_merge_writes_incrementally_until_compaction(frame, tmp_path):
    for batch_id, line in enumerate(["a,b,c,d", "a", "e", "a,a"]):
        lines_df = frame("line string", [line])
        merged_df = merging.merge_word_counts(
            lines_df, str(batch_id), str(tmp_path), parts_per_rewrite=3
        )
    part_paths = sorted((tmp_path / "parts").iterdir())
    assert [pq.read_table(path).num_rows for path in part_paths] == [4, 1, 5, 1]
    assert collect_sorted_rows(merged_df) == [
        ("a", 4, 2),
        *[(word, 1, 0) for word in "bcde"],
    ]


def test_people_upsert(spark, frame, tmp_path):
    def build_record(name, age, day):
        return json.dumps(
            {"name": name, "age": age, "timestamp": f"2025-01-{day:02d} 00:00:00"}
        )

    batches = {
        "first": [
            (1, build_record("ann", 1, 5)),
            (2, build_record("bo", 2, 5)),
            (3, build_record("", 3, 5)),
        ],
        "second": [
            (4, build_record("ann", 4, 4)),
            (5, build_record("bo", None, 5)),
            (6, build_record("Bo", 6, 1)),
        ],
        "junk": [
            (7, build_record("ann", 7, 32)),
            (8, build_record(8, 8, 9)),
            (9, "cut off {"),
        ],
    }
    output_dirs = str(tmp_path / "people"), str(tmp_path / "quarantine")
    for batch_id in ("first", "second", "junk", "first"):
        lines_df = frame("line_id bigint, line string", batches[batch_id])
        merged_df = merging.merge_people(lines_df, batch_id, *output_dirs)
    assert collect_sorted_rows(merged_df) == [
        ("Bo", 6, datetime(2025, 1, 1), 6),
        ("ann", 1, datetime(2025, 1, 5), 1),
        ("bo", None, datetime(2025, 1, 5), 5),
    ]
    assert [
        row[0]
        for row in collect_sorted_rows(merging.people_quarantine(spark, output_dirs[1]))
    ] == [3, 7, 8, 9]
