"""Column completeness metrics: null counts and fill rates.

Throughout the library, only null is treated as missing unless a function says otherwise. Blank
strings, NaN, empty arrays and structs of null fields count as values. Duplicate rows are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    map_values,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from fieldgauge.frames import chunks, create_local_dataframe, union_all
from fieldgauge.functions.measures import fill_rate, sum_or_zero
from fieldgauge.functions.names import (
    get_columns_by_type,
    for_each_column,
    name_array,
    quote,
    top_level_column,
    exclude_names,
)
from fieldgauge.functions.text import has_text

# Spark disables whole-stage codegen above 100 fields, so wider tables in a columnar format are
# best counted in batches of this many columns. Each batch reads only its own columns.
COLUMNS_PER_SCAN = 96

# Placeholder strings that source systems use for missing values.
PLACEHOLDERS = ("null", "none", "n/a", "unknown", "-", "\\N")


def per_column(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, str],
    by: Sequence[str] = (),
    columns_per_scan: int | None = None,
) -> DataFrame:
    """Apply SQL aggregate templates to each column, substituting the column for ``{0}``.

    Returns one row per ``by`` group and ``column_name``, with the group's ``total_num`` and one
    column per metric. Rows are partially aggregated before the shuffle and only the final result
    is unpivoted, so skewed groups and wide tables shuffle little data. The table is scanned once
    regardless of width, unless ``columns_per_scan`` splits the columns into batches.
    """
    if not columns:
        return per_column(
            df.withColumn("_none", lit("")), ["_none"], metrics, by
        ).limit(0)
    group_keys = [quote(name) for name in by]
    # Spark substitutes ${...} in SQL text even inside quoted identifiers, so alias those columns.
    aliases = {
        name: f"_column_{index}" for index, name in enumerate(columns) if "${" in name
    }
    aliased_df = df.withColumnsRenamed(aliases) if aliases else df

    def aggregate_batch(batch: Sequence[str]) -> DataFrame:
        sql_names = [aliases.get(name, name) for name in batch]
        metric_arrays = [
            for_each_column(sql, sql_names).alias(name) for name, sql in metrics.items()
        ]
        zipped = arrays_zip(name_array(batch).alias("column_name"), *metrics)
        wide_df = aliased_df.groupBy(*group_keys).agg(
            F.count("*").alias("total_num"), *metric_arrays
        )
        return wide_df.select(*group_keys, "total_num", inline(zipped))

    metrics_df = union_all(
        map(aggregate_batch, chunks(columns, columns_per_scan or len(columns)))
    )
    return metrics_df.select(*group_keys, "column_name", "total_num", *metrics)


def fill_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    columns_per_scan: int | None = None,
) -> DataFrame:
    """Return ``by``, column_name, total_num and unempty_num; defaults to all columns not in ``by``."""
    column_names = exclude_names(df.columns, by) if columns is None else columns
    return per_column(
        df, column_names, {"unempty_num": "count({0})"}, by, columns_per_scan
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def with_fill_rate(counts_df: DataFrame, filled: str = "unempty_num") -> DataFrame:
    """Add a ``fill_rate`` column computed from the ``filled`` count and ``total_num``."""
    return counts_df.withColumn("fill_rate", fill_rate(col(filled), col("total_num")))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's position, null count, non-null count and fill rate."""
    position = array_position(name_array(df.columns), col("column_name")) - 1
    return with_fill_rate(
        fill_counts(df).select(
            "column_name",
            position.alias("field_sort"),
            "total_num",
            (col("total_num") - col("unempty_num")).alias("empty_num"),
            "unempty_num",
        )
    )


def estimate_fill_rates(
    df: DataFrame, columns: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Estimate fill rates from one sample that includes each row with probability ``fraction``."""
    return fill_counts(df.sample(fraction=fraction, seed=seed), columns).select(
        "column_name",
        col("total_num").alias("sample_num"),
        "unempty_num",
        try_divide("unempty_num", "total_num").alias("fill_est"),
    )


def profile_effective_fill(
    df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Count the null, blank, placeholder and real values in each string column.

    A column full of '' or 'N/A' passes a null check, so ``fill_rate`` here counts only real values.
    """
    metrics = {
        "null_num": "count_if({0} IS NULL)",
        "blank_num": "count_if(trim({0}) = '')",
        "placeholder_num": f"count_if({_build_placeholder_predicate(placeholders)})",
    }
    counts_df = per_column(df, get_columns_by_type(df, StringType), metrics)
    real_count = (
        col("total_num") - col("null_num") - col("blank_num") - col("placeholder_num")
    )
    return with_fill_rate(
        counts_df.withColumn("real_num", real_count), filled="real_num"
    )


def nullify_placeholders(
    name: str, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace blanks and placeholders in a string column with null."""
    is_placeholder = expr(
        _build_placeholder_predicate(placeholders).format(quote(name))
    )
    return when(
        has_text(top_level_column(name)) & ~is_placeholder, top_level_column(name)
    )


def _build_placeholder_predicate(placeholders: Sequence[str]) -> str:
    """Build a SQL predicate template that matches any of the placeholders.

    Unlike ``lower``, the regex folds case for ASCII only. A length check skips it for long values.
    """
    max_bytes = max((len(text.encode()) for text in placeholders), default=0)
    escaped = (
        "".join(r"\x{{%x}}" % ord(char) for char in text) for text in placeholders
    )
    pattern = rf"(?i)\A(?:{'|'.join(escaped)})\z"
    return f"octet_length(trim({{0}})) BETWEEN 1 AND {max_bytes} AND trim({{0}}) RLIKE r'{pattern}'"


def profile_nested_fill(df: DataFrame) -> DataFrame:
    """Profile every nested path in struct, array and map columns, at any depth, in one scan.

    Paths use ``parent.field`` for fields, ``parent[]`` for array elements and ``parent{}`` for map
    values. ``total_num`` counts a path's null and non-null values; a null parent contributes none.
    """
    summaries = [
        F.struct(
            lit(path).alias("path"),
            sum_or_zero(count_total(top_level_column(name))).alias("total_num"),
            sum_or_zero(count_non_null(top_level_column(name))).alias("unempty_num"),
        )
        for name in get_columns_by_type(df, StructType, ArrayType, MapType)
        for path, count_total, count_non_null in _iter_nested_paths(
            name, df.schema[name].dataType
        )
    ]
    if not summaries:
        schema = "path string, total_num bigint, unempty_num bigint"
        return with_fill_rate(create_local_dataframe(df.sparkSession, [], schema))
    return with_fill_rate(
        df.agg(array(*summaries).alias("paths")).select(inline("paths"))
    )


_Counter = Callable[[Column], Column]


def _iter_nested_paths(
    path: str, data_type: DataType
) -> Iterator[tuple[str, _Counter, _Counter]]:
    """Yield ``path`` and its descendants, each with functions counting total and non-null values."""
    yield path, lambda _: lit(1), lambda value: value.isNotNull().cast("int")
    if isinstance(data_type, StructType):
        children = [
            (
                f"{path}.{field.name}",
                field.dataType,
                partial(_count_in_field, field.name),
            )
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        children = [(f"{path}[]", data_type.elementType, _count_in_array)]
    elif isinstance(data_type, MapType):
        children = [(f"{path}{{}}", data_type.valueType, _count_in_map_values)]
    else:
        children = []
    for child_path, child_type, count_in_child in children:
        for nested_path, count_total, count_non_null in _iter_nested_paths(
            child_path, child_type
        ):
            yield nested_path, partial(count_in_child, count_total), partial(
                count_in_child, count_non_null
            )


def _count_in_field(name: str, count: _Counter, struct: Column) -> Column:
    return when(struct.isNotNull(), count(struct.getField(name))).otherwise(0)


def _count_in_array(count: _Counter, elements: Column) -> Column:
    total = aggregate(elements, lit(0), lambda acc, element: acc + count(element))
    return coalesce(total, lit(0))


def _count_in_map_values(count: _Counter, mapping: Column) -> Column:
    return _count_in_array(count, map_values(mapping))
