"""Tests for streaming jobs restarted between file arrivals and after mid-batch failures."""

import math
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fieldgauge.sources.files import append_files
from fieldgauge.streaming import aggregates
from fieldgauge.streaming.feeds import process_available, read_feed
from fieldgauge.streaming.loading import PeopleLoader
from tests.support import collect_sorted_rows


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a helper that writes one landing file per list of rows.

    The helper then processes all available files with a new job instance.
    """

    def write_and_process(job_factory, schema, *batches):
        for rows in batches:
            append_files(
                frame(schema, rows).coalesce(1), str(tmp_path / "landing"), "parquet"
            )
        stream_df = read_feed(
            spark, str(tmp_path / "landing"), schema, files_per_batch=1
        )
        return collect_sorted_rows(
            process_available(job_factory(spark, str(tmp_path / "job")), stream_df)
        )

    return write_and_process


def make_job_failing_after_write(job_class):
    class FailingJob(job_class):
        def store_batch(self, batch_df, batch_id):
            super().store_batch(batch_df, batch_id)
            raise OSError("stopped before progress was saved")

    return FailingJob


def test_word_count_is_idempotent_on_batch_replay(deliver):
    job_class = aggregates.RunningWordCount
    assert deliver(job_class, "line string", ["a,b", None], ["a"]) == [
        ("a", 2),
        ("b", 1),
    ]
    with pytest.raises(StreamingQueryException):
        deliver(make_job_failing_after_write(job_class), "line string", ["b,c"])
    assert deliver(job_class, "line string", ["c,"]) == [("a", 2), ("b", 2), ("c", 2)]


def test_compaction_limits_directories_merged_on_read(spark, deliver, tmp_path):
    class FrequentlyCompactedWordCount(aggregates.RunningWordCount):
        batches_per_rewrite = 2

    batches = [["a,b"], ["b"], ["c"], ["b"], ["d"]]
    assert deliver(FrequentlyCompactedWordCount, "line string", *batches) == [
        ("a", 1),
        ("b", 3),
        ("c", 1),
        ("d", 1),
    ]
    input_files = (
        FrequentlyCompactedWordCount(spark, str(tmp_path / "job")).result().inputFiles()
    )
    assert len({path.rpartition("/")[0] for path in input_files}) == 2


def test_fill_report(deliver):
    job_factory = partial(aggregates.RunningFillReport, group="system", exclude=["PT"])
    schema = "system string, a int, pt string"
    assert deliver(job_factory, schema, [(None, 1, "d"), ("web", None, "d")]) == [
        (None, "a", 1, 1, 1.0),
        ("web", "a", 1, 0, 0.0),
    ]
    assert deliver(job_factory, schema, [(None, None, "d")])[0] == (
        None,
        "a",
        2,
        1,
        0.5,
    )


def test_fill_report_with_wide_schema(deliver):
    schema = ", ".join(["system string", *[f"c{n} int" for n in range(120)]])
    row = ("web", *[n % 2 or None for n in range(120)])
    report = deliver(
        partial(aggregates.RunningFillReport, group="system"), schema, [row], [row]
    )
    assert report == sorted(("web", f"c{n}", 2, 2 * (n % 2), n % 2) for n in range(120))


def test_hourly_scores(deliver):
    # This hour falls in a daylight saving time gap in the session time zone.
    hour = datetime(2025, 3, 9, 2)
    event_time = hour + timedelta(minutes=30)
    day = timedelta(hours=24)
    schema = "score_id bigint, score double, scored_at timestamp_ntz, arrived_at timestamp_ntz"
    first_batch = [
        (1, 10.0, event_time, event_time + day),
        (2, math.nan, event_time, event_time),
        (3, 1.0, None, event_time),
    ]
    second_batch = [
        first_batch[0],
        (4, 20.0, hour, event_time),
        (5, 99.0, event_time, event_time + day + timedelta(microseconds=1)),
    ]
    assert deliver(aggregates.HourlyScores, schema, first_batch) == [(hour, 2, 0, 10.0)]
    assert deliver(aggregates.HourlyScores, schema, second_batch) == [
        (hour, 3, 1, 15.0)
    ]


def test_readiness_uses_third_earliest_timestamp_regardless_of_arrival_order(deliver):
    def make_rows(branch, *days):
        return [(branch, datetime(2025, 1, day)) for day in days]

    job_factory = partial(aggregates.PartitionReadiness, keys=["branch"])
    schema = "branch string, loaded_at timestamp_ntz"
    assert deliver(
        job_factory,
        schema,
        make_rows(None, 9, 8, 7, 6) + make_rows("b", 1),
        make_rows("b", 2),
    ) == [
        (None, 4, True, datetime(2025, 1, 8)),
        ("b", 2, False, None),
    ]
    with pytest.raises(StreamingQueryException):
        failing_job_factory = partial(
            make_job_failing_after_write(aggregates.PartitionReadiness), keys=["branch"]
        )
        deliver(failing_job_factory, schema, make_rows(None, 1, 1))
    assert deliver(job_factory, schema) == [
        (None, 6, True, datetime(2025, 1, 6)),
        ("b", 2, False, None),
    ]


def test_people_are_loaded_exactly_once(spark, deliver, tmp_path):
    schema = "line_id bigint, file_name string, line string"
    assert deliver(PeopleLoader, schema, [(1, "f", "ann 7"), (2, "f", "ann")]) == [
        (1, "ann", 7)
    ]
    assert deliver(PeopleLoader, schema, [(3, "g", "ann 7")]) == [
        (1, "ann", 7),
        (3, "ann", 7),
    ]
    assert collect_sorted_rows(
        PeopleLoader(spark, str(tmp_path / "job")).quarantined()
    ) == [(2, "f", "ann")]
