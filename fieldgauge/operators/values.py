"""Exact profiles of column values.

Values are counted before any further processing, so map-side aggregation reduces even a heavily
skewed value to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    length,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from fieldgauge.frames import create_local_dataframe
from fieldgauge.functions.measures import sum_or_zero
from fieldgauge.functions.names import (
    get_columns_by_type,
    name_array,
    quote,
    top_level_column,
)
from fieldgauge.functions.text import to_format_pattern


def unpivot_columns(
    table: DataFrame, columns: Sequence[str], value_types: Mapping[str, type]
) -> DataFrame:
    """Unpivot to one row per non-null cell, with its ``position`` and one value column per type."""

    def build_cell_sql(position: int) -> str:
        name = columns[position]
        type_matches = [
            isinstance(table.schema[name].dataType, data_type)
            for data_type in value_types.values()
        ]
        values = [quote(name) if is_match else "NULL" for is_match in type_matches]
        casts = [
            f"CAST({value} AS {sql_type})"
            for value, sql_type in zip(values, value_types)
        ]
        return f"struct({position}, {', '.join(casts)})"

    if not columns:
        schema = ", ".join(
            ["position int", *[f"{sql_type} {sql_type}" for sql_type in value_types]]
        )
        return create_local_dataframe(table.sparkSession, [], schema)
    cells = table.selectExpr(
        f"inline(array({', '.join(map(build_cell_sql, range(len(columns))))}))"
    )
    return cells.toDF("position", *value_types).dropna("all", subset=list(value_types))


def _unpivot_text_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_columns(table, columns, {"string": StringType}).toDF(
        "position", "value"
    )


def _column_name(names: Sequence[str]) -> Column:
    return get(name_array(names), "position").alias("column_name")


def count_first_column_values(table: DataFrame) -> DataFrame:
    """Count rows per value of the first column, including null; non-string values count as null."""
    first_field = table.schema[0]
    value = (
        top_level_column(first_field.name)
        if isinstance(first_field.dataType, StringType)
        else lit(None)
    )
    return table.groupBy(value.cast("string").alias("value")).count()


def count_values_as_strings(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values of columns of any type, returning each as a string in ``word``.

    Values are grouped in their native types, so only distinct values are cast to string.
    """
    aliases = [f"value_{index}" for index in range(len(columns))]
    values = table.select(*map(quote, columns)).toDF(*aliases)
    value_counts = values.groupingSets([[alias] for alias in aliases], *aliases).count()
    column_name = coalesce(
        *[when(col(alias).isNotNull(), name) for alias, name in zip(aliases, columns)]
    )
    string_value = coalesce(*[col(alias).cast("string") for alias in aliases])
    return value_counts.select(
        column_name.alias("column_name"), string_value.alias("word"), "count"
    ).filter(col("column_name").isNotNull())


def get_top_values(table: DataFrame, limit: int = 10) -> DataFrame:
    """Return each string column's most frequent values and their share, breaking ties by value.

    A default value that inflates a column's fill rate appears at rank 1. Spark applies the rank
    limit in every task before the shuffle, so no single task receives all of a column's values.
    """
    names = get_columns_by_type(table, StringType)
    value_counts = (
        _unpivot_text_columns(table, names).groupBy("position", "value").count()
    )
    rank_window = Window.partitionBy("position").orderBy(desc("count"), "value")
    top_values = value_counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= limit
    )
    non_null_counts = value_counts.groupBy("position").agg(
        F.sum("count").alias("filled")
    )
    return top_values.join(non_null_counts, "position").select(
        _column_name(names),
        "rank",
        "value",
        "count",
        (col("count") / col("filled")).alias("share"),
    )


def profile_values(table: DataFrame) -> DataFrame:
    """Compute exact distinct count, min, max and max length of string, integer and date columns.

    Min and max are computed in each column's native type and then cast to string, so 9 < 10.
    """
    value_types = {"string": StringType, "bigint": IntegralType, "date": DateType}
    names = get_columns_by_type(table, *value_types.values())
    value_counts = (
        unpivot_columns(table, names, value_types)
        .groupBy("position", *value_types)
        .count()
    )
    positions = create_local_dataframe(
        table.sparkSession, [[i] for i in range(len(names))], "position int"
    )

    def coalesce_as_string(column_fn: Callable[[str], Column]) -> Column:
        return coalesce(
            *[column_fn(value_col).cast("string") for value_col in value_types]
        )

    return (
        value_counts.unionByName(positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            _column_name(names),
            sum_or_zero("count").alias("unempty_num"),
            count("count").alias("distinct_num"),
            coalesce_as_string(F.min).alias("min_value"),
            coalesce_as_string(F.max).alias("max_value"),
            F.max(length(coalesce_as_string(col))).alias("max_length"),
        )
        .drop("position")
    )


def count_text_patterns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the format patterns in string columns, with each one's minimum value as an example."""
    return (
        _unpivot_text_columns(table, columns)
        .groupBy("position", to_format_pattern(col("value")).alias("shape"))
        .agg(count("*").alias("count"), F.min("value").alias("example"))
        .select(_column_name(columns), "shape", "count", "example")
    )
