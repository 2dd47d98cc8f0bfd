"""Readers and writers for folders of text, ORC or Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split, transform, when
from pyspark.sql.types import StructType

from fieldgauge.frames import evaluate_once
from fieldgauge.functions.names import quote, exclude_names
from fieldgauge.sources import filesystem

# CSV options that identify a table as using the warehouse's default (Hive) text format.
WAREHOUSE_TEXT_OPTIONS = {"sep": "\x01", "nullValue": "\\N", "quote": ""}


def read_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a file or folder. The text format returns one ``value`` row per line."""
    return spark.read.format(file_format).load(path)


def read_if_exists(
    spark: SparkSession, path: str, file_format: str
) -> DataFrame | None:
    """Read a file or folder, or return None if it is missing or contains no data files yet."""
    if not filesystem.exists(spark, path):
        return None
    try:
        return read_files(spark, path, file_format)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_warehouse_text(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    r"""Read U+0001-delimited text with no header or quoting and ``\N`` as the null marker.

    Spark's CSV reader is avoided because it also treats empty strings as null. Fields that are
    missing or fail to cast become null. Partition columns are derived from the folder names.
    """
    lines_df = spark.read.schema("_line string").text(path)
    field_indexes = {
        name: index
        for index, name in enumerate(exclude_names(schema.names, lines_df.columns))
    }
    null_marker = WAREHOUSE_TEXT_OPTIONS["nullValue"]
    fields = transform(
        split("_line", WAREHOUSE_TEXT_OPTIONS["sep"]),
        lambda x: when(x != null_marker, x),
    )

    def build_cast_expr(name: str, sql_type: str) -> str:
        source_expr = (
            f"get(_fields, {field_indexes[name]})"
            if name in field_indexes
            else quote(name)
        )
        return f"try_cast({source_expr} AS {sql_type}) AS {quote(name)}"

    cast_exprs = [
        build_cast_expr(field.name, field.dataType.simpleString()) for field in schema
    ]
    return lines_df.withColumn("_fields", evaluate_once(fields)).selectExpr(*cast_exprs)


def append_files(df: DataFrame, path: str, file_format: str) -> None:
    """Append ``df`` to the existing data at ``path``."""
    df.write.format(file_format).mode("append").save(path)


def replace_files(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files.

    The new data is fully staged before it is swapped in, so a failed job leaves the folder
    unchanged. The old data is archived in a hidden sibling folder, ``_<name>.history``, rather
    than deleted, so a mistyped path causes no data loss.
    """
    spark = df.sparkSession
    writer = df.write.format(file_format)
    if filesystem.exists(spark, path):
        history_path = filesystem.new_history_path(spark, path)
        writer.save(f"{history_path}-incoming")
        filesystem.move(spark, path, history_path)
        filesystem.move(spark, f"{history_path}-incoming", path)
    else:
        writer.save(path)
    return spark.read.format(file_format).schema(df.schema).load(path)
