"""Completeness metrics per business entity rather than per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_and,
    col,
    concat_ws,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType

from fieldgauge.functions.masks import NullMask
from fieldgauge.functions.names import (
    get_columns_by_type,
    for_each_column,
    quote,
    top_level_column,
)
from fieldgauge.operators.fill import PLACEHOLDERS, nullify_placeholders


def fill_by_owner(
    df: DataFrame, owner_column: str, item_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the fill rate of ``columns`` per owner and list the columns that are always null.

    Returns the owner (nulls form their own group), total_num, item_num (distinct count of
    ``item_column``), fill_rate across all checked cells, and never_filled. The distinct count makes
    Spark group by owner and item first, which also spreads a skewed owner key across tasks.
    """
    owner_stats_df = df.groupBy(quote(owner_column)).agg(
        F.count("*").alias("total_num"),
        count_distinct(quote(item_column)).alias("item_num"),
        for_each_column("count({0})", columns).alias("filled"),
    )
    non_null_counts = [col("filled")[index] for index in range(len(columns))]
    all_null_columns = [
        when(count == 0, name) for count, name in zip(non_null_counts, columns)
    ]
    return owner_stats_df.withColumns(
        {
            "fill_rate": sum(non_null_counts) / (col("total_num") * len(columns)),
            "never_filled": concat_ws(",", *all_null_columns),
        }
    ).drop("filled")


def current_version_fill(
    df: DataFrame, key_column: str, version_order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count, per column, entities with a current value and those with one only in older versions.

    An entity's current version consists of all rows tied for last by ``version_order`` (nulls
    first). Returns column_name, entity_num, unempty_num and recoverable_num. Rows are reduced to
    null bitmasks at scan time and both steps are aggregations, so entities with many versions do
    not cause skew.
    """
    mask = NullMask(columns, bits=32)
    entity_key = quote(key_column)
    order_columns = [quote(name) for name in version_order]
    version_masks_df = (
        df.select(entity_key, *order_columns, *mask.encode())
        .groupBy(entity_key, *order_columns)
        .agg(*[bit_and(word).alias(word) for word in mask.words])
    )
    mask_aggs = [
        struct(
            max_by(word, struct(*order_columns)).alias("now"),
            bit_and(word).alias("always"),
        )
        for word in mask.words
    ]
    entity_masks_df = (
        version_masks_df.groupBy(entity_key)
        .agg(array(*mask_aggs).alias("words"))
        .select("words")
    )
    # A sentinel row of null mask words affects no counts but makes empty input yield rows of zeros.
    sentinel_df = df.sparkSession.range(1).select(
        array_repeat(lit(None), len(mask_aggs))
    )
    measures = {
        "entity_num": "count(word)",
        "unempty_num": "coalesce(sum(bit_get(~word.now, {0})), 0)",
        "recoverable_num": "coalesce(sum(bit_get(word.now & ~word.always, {0})), 0)",
    }
    return mask.per_column(entity_masks_df.union(sentinel_df), col("words"), measures)


def coalesce_latest_values(
    df: DataFrame,
    key_column: str,
    version_order: Sequence[str],
    columns: Sequence[str],
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Return one row per entity with the latest non-null value of each column.

    This fills the nulls that :func:`current_version_fill` reports as recoverable. Blank strings and
    ``placeholders`` are treated as null, so they never override an older valid value. Version ties
    are broken by the greatest value, so the result does not depend on row order.
    """
    string_columns = get_columns_by_type(df, StringType)
    order_columns = [
        top_level_column(name).alias(f"order_{idx}")
        for idx, name in enumerate(version_order)
    ]

    def get_latest_value(name: str) -> Column:
        value = (
            nullify_placeholders(name, placeholders)
            if name in string_columns
            else top_level_column(name)
        )
        candidate = when(
            value.isNotNull(), struct(*order_columns, value.alias("value"))
        )
        return F.max(candidate).value.alias(name)

    return df.groupBy(quote(key_column)).agg(*map(get_latest_value, columns))
