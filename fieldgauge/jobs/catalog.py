"""Jobs that operate on catalog metadata rather than table data."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.frames import create_local_dataframe
from fieldgauge.operators.metadata import get_column_metadata
from fieldgauge.parallelism import map_as_completed
from fieldgauge.sources.files import replace_files
from fieldgauge.sources.metastore import Metastore
from fieldgauge.sources.tables import ManagedTable


def publish_data_dictionary(
    metastore: Metastore, output_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite ``output_dir`` with column metadata as Parquet, sorted by table and position."""
    dictionary_df = get_column_metadata(metastore, database).drop("merged_num")
    # The last sort key avoids partition skew when many databases share a table name.
    sorted_df = dictionary_df.orderBy("table_name", "field_sort", "database_name")
    return replace_files(sorted_df, output_dir, "parquet")


def list_columns(
    spark: SparkSession,
    database: str,
    tables: Sequence[str],
    exclude: Collection[str] = (),
) -> DataFrame:
    """List the columns of managed tables from their definitions, flagging those to profile.

    ``profiled`` is false for partition columns and for names in ``exclude`` (case-insensitive).
    """
    excluded = {name.lower() for name in exclude}
    table_columns = map_as_completed(
        spark, lambda name: ManagedTable(spark, database, name).columns(), tables
    )
    rows = [
        (
            table,
            column.name,
            position,
            column.isPartition,
            not column.isPartition and column.name.lower() not in excluded,
        )
        for table, columns in sorted(table_columns)
        for position, column in enumerate(columns)
    ]
    schema = (
        "table_name string, column_name string, field_sort bigint, "
        "is_partition boolean, profiled boolean"
    )
    return create_local_dataframe(spark, rows, schema)
