"""Completeness reports for the warehouse's databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.frames import prepend_literal_columns, union_all
from fieldgauge.jobs import reports
from fieldgauge.jobs.profiling import profile_resumably
from fieldgauge.operators.fill import fill_counts
from fieldgauge.operators.fill_trends import compare_fill_reports
from fieldgauge.plans.warehouse import (
    LOAD_COLUMNS,
    TABLES_BY_DATABASE,
    split_by_arrival_time,
    open_store,
    read_tables,
)
from fieldgauge.sources.metastore import Metastore
from fieldgauge.sources.stores import FolderStore
from fieldgauge.workspace import new_database, new_folder


def _open_sources(spark: SparkSession, folder: str) -> tuple[Metastore, FolderStore]:
    return Metastore.from_folder(spark, folder), open_store(spark, folder)


def fill_report_database(
    spark: SparkSession, folder: str, database: str = "insure"
) -> DataFrame:
    """Publish the fill rate of every column in a database, with table and column comments."""
    target_db = new_database(spark, "reports")
    return reports.publish_fill_report(
        *_open_sources(spark, folder), database, target_db
    ).rows


def fill_report_single_table(
    spark: SparkSession, folder: str, database: str = "insure", table: str = "claims"
) -> DataFrame:
    """Publish the fill rate of every column in one table as ORC, with uppercase names."""
    target_db = new_database(spark, "reports")
    return reports.publish_table_fill_report(
        *_open_sources(spark, folder), database, table, target_db
    ).rows


def null_report_by_name(
    spark: SparkSession, folder: str, database: str = "insure"
) -> DataFrame:
    """Publish a database's null counts, with columns numbered in name order."""
    target_db = new_database(spark, "reports")
    return reports.publish_null_report_by_name(
        *_open_sources(spark, folder), database, target_db
    ).rows


def null_report_table_by_table(
    spark: SparkSession, folder: str, database: str = "landing"
) -> DataFrame:
    """Publish a database's null counts, appending each table's results as it completes."""
    target_db = new_database(spark, "reports")
    sources = _open_sources(spark, folder)
    return reports.publish_null_report_table_by_table(
        *sources, database, target_db
    ).rows


def null_report_whole_database(
    spark: SparkSession, folder: str, database: str = "insure"
) -> DataFrame:
    """Publish a database's null counts in a single write, in catalog order."""
    target_db = new_database(spark, "reports")
    return reports.publish_null_report(
        *_open_sources(spark, folder), database, target_db
    ).rows


def warehouse_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one completeness summary row per table, across all databases that have data."""
    return reports.score_databases(
        *_open_sources(spark, folder), list(TABLES_BY_DATABASE), LOAD_COLUMNS
    ).rows


def fill_report_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Profile tables in two runs; the second resumes the first, skipping completed tables."""
    store = open_store(spark, folder)
    report_path = new_folder(spark, "resumed_report")
    initial_tables = [("insure", "claims"), ("insure", "policies")]
    all_tables = [
        *initial_tables,
        ("insure", "policy_type"),
        ("landing", "user_scores"),
    ]
    profile_resumably(store, initial_tables, report_path, LOAD_COLUMNS)
    return profile_resumably(store, all_tables, report_path, LOAD_COLUMNS).drop(
        "database_name"
    )


def fill_report_changes(
    spark: SparkSession, folder: str, cutoff: str = "2025-03-01"
) -> DataFrame:
    """Report column fill rate changes between rows loaded before and since the cutoff date."""
    counts_before, counts_after = [], []
    for name, df in read_tables(spark, folder, ["policies", "claims"]).items():
        for period_counts, period_df in zip(
            (counts_before, counts_after),
            split_by_arrival_time(df, "loaded_at", [cutoff]),
        ):
            period_counts.append(
                prepend_literal_columns(fill_counts(period_df), table_name=name)
            )
    return compare_fill_reports(union_all(counts_before), union_all(counts_after))
