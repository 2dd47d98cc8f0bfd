"""Fill counts from Parquet footer statistics, which include null counts for flat columns.

Reading a few kilobytes per file instead of scanning it cuts hours to minutes on a large table.
This uses Spark's aggregate pushdown. It is opt-in because it relies on the writer's statistics
being correct, and because Spark resolves footer columns by position: all files must store the
same columns in the same order.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from fieldgauge.functions.names import exclude_names
from fieldgauge.operators.fill import COLUMNS_PER_SCAN, fill_counts
from fieldgauge.session import create_isolated_session

_PUSHDOWN_CONFIG = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)

_log = logging.getLogger(__name__)


def footer_fill_counts(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Compute :func:`fill_counts` for Parquet files, using footer statistics where possible.

    Nested and partition columns are always scanned. Falls back to a full scan if ``where`` is given
    or an initial check finds a footer without statistics. The result belongs to an isolated
    session; in another session's plan it is still correct, but requires a scan.
    """
    df = spark.read.load(path, "parquet", schema)
    column_names = df.columns if columns is None else list(columns)

    def count_in_batches(
        source_df: DataFrame, selected_columns: Sequence[str]
    ) -> DataFrame:
        return fill_counts(
            source_df, selected_columns, columns_per_scan=COLUMNS_PER_SCAN
        )

    if where is not None:
        return count_in_batches(df.filter(where), column_names)
    partition_columns = spark.read.schema("_nothing int").parquet(path).columns[1:]
    try:
        file_schema = spark.read.parquet(path, recursiveFileLookup=True).schema
        primitive_columns = {
            field.name
            for field in file_schema
            if not isinstance(field.dataType, _NESTED_TYPES)
        }
        footer_columns = exclude_names(
            [name for name in column_names if name in primitive_columns],
            partition_columns,
        )
        reader = create_isolated_session(spark, _PUSHDOWN_CONFIG).read.schema(
            _build_leaf_aligned_schema(file_schema, footer_columns)
        )
        footer_counts_df = count_in_batches(reader.parquet(path), footer_columns)
        footer_counts_df.write.format("noop").mode("append").save()
    except (Py4JJavaError, PySparkException):
        _log.warning(
            "scanning %s: it has no footers, or not all state their nulls", path
        )
        return count_in_batches(df, column_names)
    scan_columns = exclude_names(column_names, footer_columns)
    return (
        footer_counts_df.unionByName(count_in_batches(df, scan_columns))
        if scan_columns
        else footer_counts_df
    )


def _build_leaf_aligned_schema(
    file_schema: StructType, columns: Sequence[str]
) -> StructType:
    """Build a schema that aligns ``columns`` with their footer positions using unread padding fields."""
    padded_schema = StructType()
    for field in file_schema:
        if field.name in columns:
            padded_schema.add(field)
            continue
        for _ in range(_count_leaf_columns(field.dataType)):
            padded_schema.add(f"_leaf_{len(padded_schema)}", "integer")
    return padded_schema


def _count_leaf_columns(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return sum(_count_leaf_columns(field.dataType) for field in data_type)
    if isinstance(data_type, MapType):
        return _count_leaf_columns(data_type.keyType) + _count_leaf_columns(
            data_type.valueType
        )
    if isinstance(data_type, ArrayType):
        return _count_leaf_columns(data_type.elementType)
    return 2 if isinstance(data_type, VariantType) else 1
