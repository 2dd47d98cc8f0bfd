"""Detect schema drift between metastore column definitions and actual table schemas.

Reports join on column name, so they silently drop any column that exists on only one side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, levenshtein, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampNTZType

from fieldgauge.frames import prepend_literal_columns, create_local_dataframe, union_all
from fieldgauge.functions.text import lower_case
from fieldgauge.operators.fill import fill_counts
from fieldgauge.operators.metadata import COLUMN_KEY, get_catalog_tables, join_columns
from fieldgauge.sources.metastore import Metastore
from fieldgauge.workspace import materialize

TableMapping = Mapping[tuple[str, str], DataFrame]

_TABLE_KEY = ["database_name", "table_name"]
_NAMES_SCHEMA = "database_name string, table_name string, column_name string"


def catalog_type_text(data_type: DataType) -> str:
    """Format a type as a metastore type string: lowercase, no spaces, and one timestamp type."""
    if isinstance(data_type, ArrayType):
        return f"array<{catalog_type_text(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        key_type, value_type = map(
            catalog_type_text, (data_type.keyType, data_type.valueType)
        )
        return f"map<{key_type},{value_type}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{field.name.lower()}:{catalog_type_text(field.dataType)}"
            for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )


def detect_schema_drift(metastore: Metastore, tables: TableMapping) -> DataFrame:
    """Compare the schemas of tables, keyed by (database, lowercase name), with the catalog.

    ``status`` is 'catalog_only', 'data_only', 'type_differs' or 'same'. No table data is scanned.
    """
    spark = metastore.dbs.sparkSession
    table_keys_df = create_local_dataframe(
        spark, tables, "database_name string, table_name string"
    )
    catalog_tables_df = (
        get_catalog_tables(
            metastore, sorted({database for database, _ in tables}), scratch=()
        )
        .withColumn("table_name", lower_case("table_name"))
        .join(table_keys_df, _TABLE_KEY, "left_semi")
    )
    catalog_columns_df = (
        join_columns(metastore, catalog_tables_df)
        .groupBy(*_TABLE_KEY, lower_case("column_name").alias("column_name"))
        .agg(
            F.min(lower_case("type_name")).alias("catalog_type"),
            count("*").alias("entry_num"),
        )
    )
    actual_fields = [
        (*table_key, field.name.lower(), catalog_type_text(field.dataType))
        for table_key, df in tables.items()
        for field in df.schema
    ]
    actual_columns_df = create_local_dataframe(
        spark, actual_fields, f"{_NAMES_SCHEMA}, actual_type string"
    )
    status = (
        when(isnull("actual_type"), "catalog_only")
        .when(isnull("entry_num"), "data_only")
        .when(col("catalog_type") == col("actual_type"), "same")
        .otherwise("type_differs")
    )
    return catalog_columns_df.join(actual_columns_df, list(COLUMN_KEY), "full").select(
        *COLUMN_KEY, "catalog_type", "actual_type", status.alias("status")
    )


def find_rename_candidates(metastore: Metastore, tables: TableMapping) -> DataFrame:
    """Pair each table's catalog-only columns with its data-only columns to find possible renames.

    Returns the edit ``distance`` between the names and the data column's fill counts. The number
    of candidates is limited by each table's column count, and only data-only columns are scanned.
    """
    spark = metastore.dbs.sparkSession
    drift_df = detect_schema_drift(metastore, tables).filter(
        col("status").endswith("_only")
    )
    drift_df = materialize(drift_df, "unmatched_columns")
    data_only_df = drift_df.filter(col("status") == "data_only").select(*COLUMN_KEY)
    data_only_keys = set(map(tuple, data_only_df.collect()))
    count_dfs = [
        create_local_dataframe(
            spark, [], f"{_NAMES_SCHEMA}, total_num bigint, unempty_num bigint"
        )
    ]
    for (database, table_name), df in tables.items():
        columns = [
            c for c in df.columns if (database, table_name, c.lower()) in data_only_keys
        ]
        if columns:
            fill_counts_df = fill_counts(df, columns)
            count_dfs.append(
                prepend_literal_columns(
                    fill_counts_df, database_name=database, table_name=table_name
                )
            )
    catalog_only_df = drift_df.filter(col("status") == "catalog_only")
    return (
        catalog_only_df.select(*_TABLE_KEY, col("column_name").alias("catalog_column"))
        .join(
            union_all(count_dfs).withColumn("data_column", lower_case("column_name")),
            _TABLE_KEY,
        )
        .select(
            *_TABLE_KEY,
            "catalog_column",
            "data_column",
            levenshtein("catalog_column", "data_column").alias("distance"),
            "total_num",
            "unempty_num",
        )
    )
