"""Extract table and column comments from the five metastore tables.

Parameters are aggregated to one row per table before joining columns, to avoid join fan-out. All
joins are inner joins, so tables without a database, parameters, storage descriptor or columns are
excluded. :func:`fieldgauge.operators.catalog_audit.excluded_tables` reports the reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from fieldgauge.functions.text import is_one_of, lower_case
from fieldgauge.sources.metastore import Metastore

# SQL LIKE patterns for temporary tables excluded from reports. Matching is case-sensitive and '_'
# matches any single character, so 'template' is excluded but 'temp' is not.
TEMP_TABLE_PATTERNS = ("select_sql_temp_table%", "temp_%")

COMMENT_KEY = "comment"
COLUMN_KEY = ("database_name", "table_name", "column_name")
DESCRIPTION_COLUMNS = (
    "database_name",
    "table_name",
    "table_comment",
    "column_name",
    "column_comment",
)

CaseFold = Callable[[Column], Column]
MergeFunction = Callable[[DataFrame], DataFrame]


def is_temp_table(
    table_name: Column, patterns: Sequence[str] = TEMP_TABLE_PATTERNS
) -> Column:
    """Check whether a table name matches any of the LIKE patterns."""
    return reduce(
        lambda acc, pattern: acc | table_name.like(pattern), patterns, lit(False)
    )


def get_catalog_tables(
    metastore: Metastore,
    databases: str | Sequence[str] | None = None,
    scratch: Sequence[str] = TEMP_TABLE_PATTERNS,
) -> DataFrame:
    """Return tbl_id, sd_id, database_name and table_name for the given databases (default: all)."""
    databases_df = metastore.dbs
    if databases is not None:
        database_names = [databases] if isinstance(databases, str) else list(databases)
        databases_df = databases_df.filter(is_one_of(col("name"), database_names))
    tables_df = metastore.tbls.filter(~is_temp_table(col("tbl_name"), scratch))
    return tables_df.join(databases_df, "db_id").selectExpr(
        "tbl_id", "sd_id", "name AS database_name", "tbl_name AS table_name"
    )


def join_columns(metastore: Metastore, tables_df: DataFrame) -> DataFrame:
    """Join tables to their columns; a shared column descriptor is repeated for each table."""
    return tables_df.join(metastore.sds, "sd_id").join(metastore.columns_v2, "cd_id")


def get_table_parameter(metastore: Metastore, key: str, alias: str) -> DataFrame:
    """Return ``tbl_id`` and the value of parameter ``key`` as ``alias``, for tables that define it."""
    params_df = metastore.table_params.filter(is_one_of(col("param_key"), [key]))
    return params_df.select("tbl_id", col("param_value").alias(alias))


def summarize_table_parameters(metastore: Metastore) -> DataFrame:
    """Aggregate parameters to one row per table: count, comment, minimum value and null flag."""
    is_comment = col("param_key") == COMMENT_KEY
    return metastore.table_params.groupBy("tbl_id").agg(
        count("*").alias("param_num"),
        F.min(when(is_comment, col("param_value"))).alias("own_comment"),
        F.min("param_value").alias("least_value"),
        bool_or(isnull("param_value")).alias("has_null_value"),
    )


def _deduplicate_column_entries(
    metastore: Metastore,
    tables_df: DataFrame,
    fold: CaseFold | None,
    value_exprs: Sequence[str],
    merge_fn: MergeFunction,
) -> DataFrame:
    """Join tables to their columns, select ``value_exprs`` and deduplicate by name with ``merge_fn``.

    Column names are unique within a column descriptor. Without case folding, duplicates can only
    come from tables that share a name, so the columns of all other tables skip the shuffle.
    """
    name_columns = [
        (fold(col(name)) if fold else col(name)).alias(name) for name in COLUMN_KEY[1:]
    ]

    def select_entries(df: DataFrame) -> DataFrame:
        return join_columns(metastore, df).select(
            "database_name", *name_columns, *map(expr, value_exprs)
        )

    enriched_df = tables_df.join(summarize_table_parameters(metastore), "tbl_id")
    if fold:
        return merge_fn(select_entries(enriched_df))
    same_name_count = count("*").over(Window.partitionBy("database_name", "table_name"))
    enriched_df = enriched_df.withColumn("alone", same_name_count == 1)
    merged_df = merge_fn(select_entries(enriched_df.filter("NOT alone")))
    return select_entries(enriched_df.filter("alone")).unionByName(merged_df)


def get_column_metadata(
    metastore: Metastore,
    databases: str | Sequence[str] | None = None,
    fold: CaseFold | None = None,
    fallback_to_any_parameter: bool = False,
    scratch: Sequence[str] = TEMP_TABLE_PATTERNS,
) -> DataFrame:
    """Return one row per catalog column, with its comments and ordinal position ``field_sort``.

    ``fold`` (``lower_case`` or ``upper_case``) merges tables and columns that differ only in case,
    keeping the minimum comments and position. ``merged_num`` is the number of merged entries.
    With ``fallback_to_any_parameter``, a table without a comment uses its minimum parameter value.
    """
    value_columns = ["own_comment", "least_value", "comment", "integer_idx"]

    def merge_with_min(entries_df: DataFrame) -> DataFrame:
        min_exprs = [F.min(name).alias(name) for name in value_columns]
        return entries_df.groupBy(*COLUMN_KEY).agg(
            *min_exprs, count("*").alias("merged_num")
        )

    tables_df = get_catalog_tables(metastore, databases, scratch)
    merged_df = _deduplicate_column_entries(
        metastore, tables_df, fold, [*value_columns, "1L AS merged_num"], merge_with_min
    )
    comment_columns = (
        ["own_comment", "least_value"] if fallback_to_any_parameter else ["own_comment"]
    )
    return merged_df.withColumns(
        {
            "table_comment": coalesce(*comment_columns),
            "column_comment": col("comment"),
            "field_sort": col("integer_idx").cast("bigint"),
        }
    ).select(*DESCRIPTION_COLUMNS, "field_sort", "merged_num")


def get_top_ranked_metadata(
    metastore: Metastore,
    databases: str | Sequence[str] | None = None,
    fold: CaseFold | None = None,
) -> DataFrame:
    """Return the top-ranked entry for each catalog column, regardless of parameter key.

    Entries rank by parameter value ascending (nulls first), then by comment descending (nulls last).
    """
    value_exprs = [
        "if(has_null_value, NULL, least_value) AS table_comment",
        "comment AS column_comment",
    ]
    rank_window = Window.partitionBy(*COLUMN_KEY).orderBy(
        asc_nulls_first("table_comment"), desc_nulls_last("column_comment")
    )

    def keep_top_ranked(entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.withColumn("rank", row_number().over(rank_window))
            .filter("rank = 1")
            .drop("rank")
        )

    tables_df = get_catalog_tables(metastore, databases)
    return _deduplicate_column_entries(
        metastore, tables_df, fold, value_exprs, keep_top_ranked
    ).select(*DESCRIPTION_COLUMNS)


def get_column_names(
    metastore: Metastore,
    databases: str | Sequence[str] | None = None,
    scratch: Sequence[str] = TEMP_TABLE_PATTERNS,
) -> DataFrame:
    """Return the distinct lowercase table and column names covered by the column metadata."""
    tables_df = get_catalog_tables(metastore, databases, scratch)
    return _deduplicate_column_entries(
        metastore, tables_df, lower_case, [], lambda df: df.distinct()
    )


def count_columns_per_table(
    metastore: Metastore, databases: str | Sequence[str] | None = None
) -> DataFrame:
    """Return the lowercase name and ``column_num`` of each table eligible for profiling."""
    columns_df = get_column_names(metastore, databases)
    return columns_df.groupBy("database_name", "table_name").agg(
        count("*").alias("column_num")
    )


def collect_table_keys(metadata_df: DataFrame) -> list[tuple[str, str]]:
    """Collect the sorted, distinct (database, table) pairs so a job can plan one scan per table."""
    return sorted(
        map(
            tuple,
            metadata_df.select("database_name", "table_name").distinct().collect(),
        )
    )


def collect_columns_by_table(
    metadata_df: DataFrame,
) -> dict[tuple[str, str], list[str]]:
    """Collect the column names of each (database, table) so its scan can prune other columns."""
    tables_df = metadata_df.groupBy("database_name", "table_name").agg(
        collect_list("column_name")
    )
    return {
        (database, table): columns
        for database, table, columns in sorted(tables_df.collect())
    }


def list_table_names(metastore: Metastore, database: str) -> list[str]:
    """Return the sorted names of the tables eligible for profiling in one database."""
    return [
        table for _, table in collect_table_keys(get_column_names(metastore, database))
    ]
