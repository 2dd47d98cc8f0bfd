"""Tests for the CLI, run in-process against the test Spark session."""

import pytest

from fieldgauge.cli import main
from fieldgauge.sources.files import append_files
from fieldgauge.sources.tables import list_tables
from fieldgauge.workspace import unique_name
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main(["--show", "100", *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_report_commands(spark, run, data_dir):
    source_args = ["--metastore-folder", data_dir, "--data-folder", data_dir]
    target_args = ["--target", unique_name("reports")]
    assert "|fax " in run("fill-report", "insure", *source_args, *target_args)
    assert "|attrs " not in run(
        "null-report", "landing", *source_args, *target_args, "--exclude", "attrs"
    )
    assert list_tables(spark, target_args[1]) == [
        "fill_counts",
        "fill_report",
        "null_report",
    ]
    assert "saturation" in run("profile-database", target_args[1])
    assert "worst_column" in run("scorecard", "landing", *source_args)
    stderr = run(
        "fill-report",
        "insure",
        "--table",
        "nowhere",
        *source_args,
        *target_args,
        status=1,
    )
    assert "insure.nowhere" in stderr


def test_audit_commands(run, data_dir):
    check_args = [
        "check-rules",
        "insure",
        "--data-folder",
        data_dir,
        "--target",
        unique_name("rules"),
    ]
    assert "|named " in run(
        *check_args, "--rule", "policy_type", "named", "type_name <> ''"
    )
    assert "nowhere" in run(
        *check_args, "--rule", "policy_type", "broken", "nowhere > 0", status=1
    )
    assert "r_regionkey" in run(
        "join-keys", "shop", "nation", "region", "--data-folder", data_dir
    )
    assert "violation_num" in run("dependencies", f"{data_dir}/region.parquet")


def test_file_commands(run, tmp_path):
    input_path = tmp_path / "lines.txt"
    people_dir = tmp_path / "people"
    input_path.write_text("ann 7\nann 8\nbroken\n", encoding="utf-8")
    assert "broken" in run("load-text", input_path, people_dir, status=1)
    run("load-text", input_path, people_dir, "--quarantine", tmp_path / "bad")
    assert "|ann  |2    |" in run("value-count", people_dir)
    assert "fill_rate" in run("profile-files", people_dir)
    assert "files_after" in run("compact", people_dir)
    stdout = run(
        "word-count",
        input_path,
        tmp_path / "words",
        "--format",
        "text",
        "--delimiter",
        " ",
    )
    assert "(ann,2)" in stdout


def test_load_text_with_custom_schema_and_delimiter(run, spark, tmp_path):
    input_path = tmp_path / "lines.txt"
    quarantine_dir = tmp_path / "bad"
    input_path.write_text(
        "2025-01-02|1.5|\n2025-01-02|1.5\nsoon|2|x\n", encoding="utf-8"
    )
    format_args = [
        "--schema",
        "day date, value double, line string",
        "--delimiter",
        "|",
    ]
    assert "|2025-01-02|1.5 " in run(
        "load-text",
        input_path,
        tmp_path / "out",
        *format_args,
        "--quarantine",
        quarantine_dir,
    )
    assert collect_sorted_rows(spark.read.text(str(quarantine_dir))) == [
        ("2025-01-02|1.5",),
        ("soon|2|x",),
    ]


def test_wait_ready(run, data_dir):
    wait_args = [
        "wait-ready",
        "insure.policy_type",
        "--data-folder",
        data_dir,
        "--timeout-seconds",
        0,
    ]
    assert "true" in run(*wait_args)
    assert "policy_type" in run(*wait_args, "--min-rows", 10**6, status=1)


def test_sql_plan_and_dictionary_commands(run, data_dir, tmp_path):
    assert "IT'S" in run(
        "sql", "SELECT upper_name(:name) AS loud", "--value", "name=it's"
    )
    assert "riders[]" in run("plan", "nested_fill_report", data_dir)
    dictionary_args = ["dictionary", tmp_path / "out", "--metastore-folder", data_dir]
    assert "policy_type" in run(*dictionary_args, "--database", "insure")


def test_stream_resumes_across_runs(run, frame, tmp_path):
    landing_dir = tmp_path / "landing"
    for expected_count in (2, 4):
        append_files(frame("line string", ["a,a"]), str(landing_dir), "parquet")
        stdout = run(
            "stream",
            "word-count",
            landing_dir,
            tmp_path / "job",
            "--schema",
            "line string",
        )
        assert f"|a   |{expected_count} " in stdout
