"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import logging
import sys
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldgauge.functions.user_functions import register_functions
from fieldgauge.jobs import (
    compaction,
    counting,
    gates,
    loading,
    profiling,
    reports,
    validity,
)
from fieldgauge.jobs.catalog import publish_data_dictionary
from fieldgauge.operators import relations
from fieldgauge.operators.delimited import LineFormat
from fieldgauge.operators.fill import profile_nulls
from fieldgauge.operators.people import PEOPLE_LINE_FORMAT
from fieldgauge.plans import discover_plans
from fieldgauge.session import build_session
from fieldgauge.sources.files import read_files
from fieldgauge.sources.jdbc import JdbcDatabase
from fieldgauge.sources.metastore import Metastore
from fieldgauge.sources.sql import run_sql
from fieldgauge.sources.stores import CatalogStore, FolderStore, TableStore
from fieldgauge.sources.tables import UnknownTableError
from fieldgauge.streaming import aggregates
from fieldgauge.streaming.feeds import FILES_PER_BATCH, process_available, read_feed
from fieldgauge.streaming.loading import PeopleLoader

CommandHandler = Callable[[SparkSession, Namespace], DataFrame]

# Errors caused by bad arguments or data, reported with a message but no traceback.
EXPECTED_ERRORS = (
    UnknownTableError,
    TimeoutError,
    compaction.CompactionError,
    loading.BadLineError,
    validity.InvalidRuleError,
)

NULL_REPORT_MODES = {
    "at-once": reports.publish_null_report,
    "table-by-table": reports.publish_null_report_table_by_table,
    "by-name": reports.publish_null_report_by_name,
    "from-snapshot": reports.publish_null_report_from_snapshot,
}

STREAM_JOBS = {
    "fill-report": lambda spark, args: aggregates.RunningFillReport(
        spark, args.target, args.group, **_get_exclude_kwargs(args)
    ),
    "readiness": lambda spark, args: aggregates.PartitionReadiness(
        spark, args.target, [args.partition, args.group]
    ),
    "word-count": lambda spark, args: aggregates.RunningWordCount(spark, args.target),
    "hourly-scores": lambda spark, args: aggregates.HourlyScores(spark, args.target),
    "load-people": lambda spark, args: PeopleLoader(spark, args.target),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, print the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master, args.hive, dict(args.conf))
    try:
        args.command(spark, args).show(args.show, truncate=False)
    except EXPECTED_ERRORS as error:
        print(f"fieldgauge: {error}", file=sys.stderr)
        return 1
    return 0


def _run_fill_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish non-null counts and exact saturation for a database or a single table."""
    inputs = (
        _create_metastore(spark, args),
        _create_table_store(spark, args),
        args.database,
    )
    options = {"target": args.target, **_get_exclude_kwargs(args)}
    if args.table:
        return reports.publish_table_fill_report(*inputs, args.table, **options).rows
    return reports.publish_fill_report(*inputs, **options).rows


def _run_null_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish null counts and rounded saturation for a database."""
    inputs = (
        _create_metastore(spark, args),
        _create_table_store(spark, args),
        args.database,
    )
    return NULL_REPORT_MODES[args.style](
        *inputs, args.target, **_get_exclude_kwargs(args)
    ).rows


def _run_scorecard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise completeness per table across databases."""
    inputs = (
        _create_metastore(spark, args),
        _create_table_store(spark, args),
        args.databases,
    )
    return reports.score_databases(*inputs, **_get_exclude_kwargs(args)).rows


def _run_dictionary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a data dictionary of all catalog columns and their comments to Parquet."""
    return publish_data_dictionary(
        _create_metastore(spark, args), args.target, args.database
    )


def _run_profile_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the nulls in every column of a file or folder."""
    return profile_nulls(read_files(spark, args.source, args.format))


def _run_profile_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the columns of every table in a session catalog database."""
    return profiling.profile_database(spark, args.database, **_get_exclude_kwargs(args))


def _run_check_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a database's tables against SQL rules; save the report and the invalid rows."""
    rules = [validity.ValidationRule(*rule) for rule in args.rule]
    tables = _load_tables(spark, args, [rule.table for rule in rules])
    return validity.publish_validity_report(tables, rules, args.target)


def _run_join_keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find candidate join keys: columns of the given tables with overlapping values."""
    return relations.find_value_overlaps(_load_tables(spark, args, args.tables))


def _run_dependencies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure functional dependencies between the columns of a file or folder."""
    return relations.dependencies(read_files(spark, args.source, args.format))


def _run_compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files in each partition of a folder."""
    sizes = args.small_bytes, args.target_bytes
    return compaction.compact_folder(spark, args.folder, args.format, *sizes)


def _run_word_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the words in the first column of the source, overwriting the target folder."""
    return counting.count_words(
        spark, args.source, args.target, args.format, args.delimiter
    )


def _run_value_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the values in the first column of the source, if it exists."""
    return counting.count_values(spark, args.source, args.format)


def _run_load_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse delimited lines ('name age' by default) and append typed rows to the target folder."""
    schema = (
        StructType.fromDDL(args.schema) if args.schema else PEOPLE_LINE_FORMAT.schema
    )
    line_format = LineFormat(schema, args.delimiter)
    return loading.load_delimited(
        spark, args.source, args.target, line_format, args.format, args.quarantine
    )


def _run_wait_ready(spark: SparkSession, args: Namespace) -> DataFrame:
    """Poll session catalog or JDBC tables until they all reach the minimum row count."""

    def count_rows(table: str) -> DataFrame:
        if args.jdbc_url:
            return _create_jdbc_database(args).row_count(spark, table)
        database, _, name = table.rpartition(".")
        return gates.stored_row_count(
            _create_table_store(spark, args), database or "default", name
        )

    row_counters = {table: partial(count_rows, table) for table in args.tables}
    return gates.wait_until_ready(
        row_counters, args.min_rows, args.poll_seconds, args.timeout_seconds
    )


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that have arrived since the last run."""
    stream_df = read_feed(spark, args.source, args.schema, args.files_per_batch)
    return process_available(STREAM_JOBS[args.job](spark, args), stream_df)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run parameterized SQL with the library's functions registered."""
    register_functions(spark)
    identifiers = {key: tuple(name.split(".")) for key, name in args.name}
    return run_sql(spark, args.statement, names=identifiers, values=dict(args.value))


def _run_plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined analysis on a warehouse export."""
    return discover_plans()[args.name](spark, args.folder)


def _create_jdbc_database(args: Namespace) -> JdbcDatabase:
    password_file = args.jdbc_password_file
    password = (
        password_file.read_text(encoding="utf-8").rstrip("\r\n")
        if password_file
        else None
    )
    return JdbcDatabase(args.jdbc_url, args.jdbc_driver, args.jdbc_user, password)


def _create_metastore(spark: SparkSession, args: Namespace) -> Metastore:
    if args.jdbc_url:
        return Metastore.from_jdbc(spark, _create_jdbc_database(args), args.jdbc_quote)
    return Metastore.from_folder(spark, args.metastore_folder)


def _create_table_store(spark: SparkSession, args: Namespace) -> TableStore:
    if args.data_folder:
        return FolderStore(spark, args.data_folder, trust_footers=args.trust_footers)
    return CatalogStore(spark, trust_footers=args.trust_footers)


def _load_tables(
    spark: SparkSession, args: Namespace, names: Sequence[str]
) -> dict[str, DataFrame]:
    tables = {
        name: _create_table_store(spark, args).open(args.database, name)
        for name in names
    }
    if missing := [name for name, df in tables.items() if df is None]:
        raise UnknownTableError(f"{args.database} has no data for {', '.join(missing)}")
    return tables


def _get_exclude_kwargs(args: Namespace) -> dict[str, list[str]]:
    return {} if args.exclude is None else {"exclude": args.exclude}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_key_value_arg(parser: ArgumentParser, flag: str, description: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=description,
    )


def _add_jdbc_args(parser: ArgumentParser) -> None:
    parser.add_argument("--jdbc-driver", metavar="CLASS")
    parser.add_argument("--jdbc-user")
    parser.add_argument(
        "--jdbc-password-file", type=Path, help="a local file with the password"
    )


def _add_metastore_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--metastore-folder", help="an export of the five metastore tables"
    )
    source_group.add_argument("--jdbc-url", help="the live metastore database")
    _add_jdbc_args(parser)
    parser.add_argument(
        "--jdbc-quote", default="", help="put around names; PostgreSQL needs '\"'"
    )


def _add_store_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data-folder", help="read <table>.parquet here, not the session's catalog"
    )
    parser.add_argument(
        "--trust-footers",
        action="store_true",
        help="take null counts from Parquet footers",
    )


def _add_exclude_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--exclude", nargs="*", metavar="COLUMN", help="columns not to profile"
    )


def _add_file_args(
    parser: ArgumentParser, path_args: Sequence[str], *extra_formats: str
) -> None:
    for path_arg in path_args:
        parser.add_argument(path_arg)
    parser.add_argument(
        "--format", choices=["parquet", "orc", *extra_formats], default="parquet"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fieldgauge", description="Completeness profiling on Spark."
    )
    parser.add_argument(
        "--master", help="for example local[8]; by default left to spark-submit"
    )
    parser.add_argument("--hive", action="store_true", help="use the Hive catalog")
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: CommandHandler) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    fill_cmd = add_command("fill-report", _run_fill_report)
    null_cmd = add_command("null-report", _run_null_report)
    scorecard_cmd = add_command("scorecard", _run_scorecard)
    for cmd in (fill_cmd, null_cmd):
        cmd.add_argument("database")
        cmd.add_argument(
            "--target", required=True, help="the database to store the report in"
        )
    fill_cmd.add_argument("--table", help="report only this table, as ORC")
    null_cmd.add_argument("--style", choices=NULL_REPORT_MODES, default="at-once")
    scorecard_cmd.add_argument("databases", nargs="+")
    for cmd in (fill_cmd, null_cmd, scorecard_cmd):
        _add_metastore_args(cmd)
        _add_store_args(cmd)
        _add_exclude_arg(cmd)

    dictionary_cmd = add_command("dictionary", _run_dictionary)
    dictionary_cmd.add_argument("target")
    dictionary_cmd.add_argument("--database", help="only this database")
    _add_metastore_args(dictionary_cmd)

    _add_file_args(add_command("profile-files", _run_profile_files), ["source"], "json")
    profile_db_cmd = add_command("profile-database", _run_profile_database)
    profile_db_cmd.add_argument("database")
    _add_exclude_arg(profile_db_cmd)

    rules_cmd = add_command("check-rules", _run_check_rules)
    keys_cmd = add_command("join-keys", _run_join_keys)
    for cmd in (rules_cmd, keys_cmd):
        cmd.add_argument("database")
        _add_store_args(cmd)
    rules_cmd.add_argument(
        "--rule",
        nargs=3,
        action="append",
        required=True,
        metavar=("TABLE", "NAME", "CONDITION"),
    )
    rules_cmd.add_argument(
        "--target", required=True, help="the database to store the results in"
    )
    keys_cmd.add_argument("tables", nargs="+")
    _add_file_args(add_command("dependencies", _run_dependencies), ["source"])

    compact_cmd = add_command("compact", _run_compact)
    _add_file_args(compact_cmd, ["folder"])
    compact_cmd.add_argument(
        "--small-bytes", type=int, default=compaction.SMALL_FILE_BYTES
    )
    compact_cmd.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )

    word_count_cmd = add_command("word-count", _run_word_count)
    _add_file_args(word_count_cmd, ["source", "target"], "text")
    word_count_cmd.add_argument("--delimiter", default=",")
    _add_file_args(add_command("value-count", _run_value_count), ["source"])
    load_cmd = add_command("load-text", _run_load_text)
    _add_file_args(load_cmd, ["source", "target"])
    load_cmd.add_argument(
        "--schema", help="the lines' first fields, like 'name string, age int'"
    )
    load_cmd.add_argument("--delimiter", default=" ")
    load_cmd.add_argument(
        "--quarantine", help="keep bad lines in this folder instead of failing"
    )

    wait_cmd = add_command("wait-ready", _run_wait_ready)
    wait_cmd.add_argument("tables", nargs="+")
    wait_cmd.add_argument("--min-rows", type=int, default=gates.MIN_ROWS)
    wait_cmd.add_argument("--poll-seconds", type=float, default=gates.POLL_SECONDS)
    wait_cmd.add_argument("--timeout-seconds", type=float)
    wait_cmd.add_argument("--jdbc-url", help="the database that has the tables")
    _add_jdbc_args(wait_cmd)
    _add_store_args(wait_cmd)

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument("source", help="the landing folder")
    stream_cmd.add_argument(
        "target", help="the folder for the job's progress and result"
    )
    stream_cmd.add_argument(
        "--schema", required=True, help="of the files, like 'line string'"
    )
    stream_cmd.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_cmd.add_argument(
        "--group", default="source_system", help="for fill-report and readiness"
    )
    stream_cmd.add_argument("--partition", default="pt", help="for readiness")
    _add_exclude_arg(stream_cmd)

    sql_cmd = add_command("sql", _run_sql)
    sql_cmd.add_argument("statement")
    _add_key_value_arg(
        sql_cmd, "--name", "a table or column name, written IDENTIFIER(:KEY)"
    )
    _add_key_value_arg(sql_cmd, "--value", "a text value, written :KEY")

    plan_cmd = add_command("plan", _run_plan)
    plans = discover_plans()
    plan_cmd.add_argument(
        "name", choices=plans, metavar="name", help="one of the plans below"
    )
    plan_cmd.add_argument("folder")
    plan_cmd.formatter_class = RawDescriptionHelpFormatter
    plan_cmd.epilog = "\n".join(
        f"{name}\n    {plans[name].__doc__.splitlines()[0]}" for name in plans
    )
    return parser
