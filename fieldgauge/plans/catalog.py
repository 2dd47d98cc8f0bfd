"""Analyses of the warehouse's metastore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.frames import prepend_literal_columns, union_all
from fieldgauge.functions.text import upper_case
from fieldgauge.jobs.catalog import publish_data_dictionary
from fieldgauge.operators import catalog_audit, drift, metadata, similarity
from fieldgauge.operators.fill import row_count
from fieldgauge.parallelism import map_as_completed
from fieldgauge.plans.warehouse import TABLES_BY_DATABASE, read_table, read_tables
from fieldgauge.sources.metastore import Metastore
from fieldgauge.workspace import new_folder

# Tables whose actual schemas are checked against the catalog for drift.
WATCHED_TABLES = (
    ("insure", "policies"),
    ("insure", "claims"),
    ("insure", "policy_type"),
    ("landing", "user_scores"),
)


def metadata_ranked(
    spark: SparkSession, folder: str, database: str | None = None
) -> DataFrame:
    """Return table and column comments, deduplicated to the top-ranked entry per column."""
    return metadata.get_top_ranked_metadata(
        Metastore.from_folder(spark, folder), database
    )


def metadata_ordinal(
    spark: SparkSession, folder: str, database: str | None = None
) -> DataFrame:
    """Publish a sorted data dictionary with each column's comments and ordinal position."""
    output_path = new_folder(spark, "data_dictionary")
    return publish_data_dictionary(
        Metastore.from_folder(spark, folder), output_path, database
    )


def metadata_upper(
    spark: SparkSession, folder: str, database: str | None = None
) -> DataFrame:
    """Return column metadata with uppercase names, merging entries that differ only in case."""
    return metadata.get_column_metadata(
        Metastore.from_folder(spark, folder), database, upper_case
    )


def catalog_table_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables eligible for profiling, with their column counts.

    Use :func:`fieldgauge.operators.metadata.list_table_names` for a list of one database's tables.
    """
    return metadata.count_columns_per_table(Metastore.from_folder(spark, folder))


def catalog_exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the catalog tables that reports silently exclude, with the reason for each."""
    return catalog_audit.excluded_tables(Metastore.from_folder(spark, folder))


def comment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report table and column comment coverage per database."""
    return catalog_audit.comment_coverage(Metastore.from_folder(spark, folder))


def column_name_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most common type and comment per column name, to find conflicts and fill gaps."""
    return catalog_audit.column_dictionary(Metastore.from_folder(spark, folder))


def suggested_column_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a comment for each undocumented column, based on columns with the same name."""
    return catalog_audit.suggested_comments(Metastore.from_folder(spark, folder))


def metastore_dangling_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned foreign keys in the metastore's internal tables."""
    return catalog_audit.dangling_ids(Metastore.from_folder(spark, folder))


def catalog_stale_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare catalog row count statistics with actual row counts for each table with data."""
    database_by_table = {
        name: database
        for database, names in TABLES_BY_DATABASE.items()
        for name in names
    }
    row_counts_df = union_all(
        prepend_literal_columns(
            row_count(df), database_name=database_by_table[name], table_name=name
        )
        for name, df in read_tables(spark, folder, database_by_table).items()
    )
    return catalog_audit.stale_row_counts(
        Metastore.from_folder(spark, folder), row_counts_df
    )


def inherit_table_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's comment, or that of the nearest commented table it was copied from."""
    return catalog_audit.inherited_comments(Metastore.from_folder(spark, folder))


def similar_schema_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pairs of near-duplicate column lists."""
    return similarity.find_similar_lists(
        Metastore.from_folder(spark, folder).columns_v2
    )


def schema_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster column lists into connected components of near-duplicates."""
    return similarity.cluster_column_lists(
        Metastore.from_folder(spark, folder).columns_v2
    )


def catalog_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drift between the catalog schemas and actual schemas of the watched tables."""
    tables = _read_watched_tables(spark, folder)
    return drift.detect_schema_drift(Metastore.from_folder(spark, folder), tables).drop(
        "database_name"
    )


def renamed_column_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find possible renames among the unmatched columns of the watched tables."""
    metastore = Metastore.from_folder(spark, folder)
    tables = _read_watched_tables(spark, folder)
    return drift.find_rename_candidates(metastore, tables).drop("database_name")


def _read_watched_tables(spark: SparkSession, folder: str) -> drift.TableMapping:
    return dict(
        map_as_completed(
            spark, lambda key: read_table(spark, folder, key[1]), WATCHED_TABLES
        )
    )
