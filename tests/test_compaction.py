"""Tests for small-file compaction: partition selection, validation and failure recovery."""

import pytest

from fieldgauge.jobs import compaction
from fieldgauge.jobs.compaction import (
    CompactionError,
    compact_and_audit,
    compact_folder,
)
from fieldgauge.operators.fill import fill_counts
from fieldgauge.sources import filesystem
from tests.support import collect_sorted_rows, collect_row_counts

SCHEMA = "number int, source string, day string"
SPECIAL_CHARS_DAY = "a b+%/:}"


@pytest.fixture
def append(frame, tmp_path):
    def append_to_partitions(days, file_format="parquet"):
        rows = [(number, None, day) for day in days for number in (1, 1, None)]
        folder = str(tmp_path / "table")
        frame(SCHEMA, rows).coalesce(1).write.save(folder, file_format, "append", "day")
        return folder

    return append_to_partitions


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_compacts_only_partitions_with_multiple_small_files(
    spark, append, tmp_path, file_format
):
    append(["007", "alone", SPECIAL_CHARS_DAY], file_format)
    folder = append(["007", SPECIAL_CHARS_DAY], file_format)
    rows_before = collect_row_counts(spark.read.load(folder, file_format))
    skipped_files = list(tmp_path.glob("*/day=alone/*"))
    assert (
        compact_folder(spark, folder, file_format, small_bytes=10)
        .filter("compacted")
        .isEmpty()
    )
    assert collect_sorted_rows(
        compact_and_audit(spark, folder, file_format).drop("bytes_before")
    ) == [
        ("007", 2, True, 1, 6, 8),
        (SPECIAL_CHARS_DAY, 2, True, 1, 6, 8),
        ("alone", 1, False, 1, 3, 4),
    ]
    assert collect_row_counts(spark.read.load(folder, file_format)) == rows_before
    assert skipped_files and all(path.exists() for path in skipped_files)


@pytest.mark.parametrize("moves", range(5))
def test_rerun_recovers_from_failure_at_any_move(spark, append, monkeypatch, moves):
    append(["a", "b"])
    folder = append(["a", "b"])
    remaining_moves = iter(range(moves))
    original_move = filesystem.move

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "move", move_or_fail)
        compact_folder(spark, folder, "parquet")
    append(["a", "b"])
    assert collect_sorted_rows(
        compact_folder(spark, folder, "parquet").select("files_after")
    ) == [(1,), (1,)]
    assert collect_sorted_rows(spark.read.parquet(folder).groupBy("day").count()) == [
        ("a", 9),
        ("b", 9),
    ]


def test_count_mismatch_preserves_original_files(spark, append, tmp_path, monkeypatch):
    append(["a"])
    folder, row_limits = append(["a"]), iter([6, 5])
    original_files = sorted(tmp_path.glob("table/*/*"))
    monkeypatch.setattr(
        compaction,
        "fill_counts",
        lambda df, by: fill_counts(df.limit(next(row_limits)), by=by),
    )
    with pytest.raises(CompactionError, match="day=a"):
        compact_folder(spark, folder, "parquet")
    assert sorted(tmp_path.glob("table/*/*")) == original_files
