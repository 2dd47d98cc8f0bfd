"""Approximate profiles from bounded-size sketches, built in one scan without shuffling values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from fieldgauge.functions.measures import finite, meets_min_ratio
from fieldgauge.functions.names import top_level_column
from fieldgauge.operators.fill import per_column
from fieldgauge.operators.fill_trends import roll_up_by_month_and_table

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error of 0.03%, with 99% confidence.
KLL_SIZE = 10_000

# Per-task sketches are first merged into this many groups, so that no single task has to
# merge them all.
MERGE_GROUPS = 64


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")


def build_cardinality_sketches(
    table: DataFrame, columns: Sequence[str], month: Column
) -> DataFrame:
    """Return a mergeable HyperLogLog ``sketch`` of the non-null values per month and column."""
    # Hash values first: the sketch ignores empty strings and supports only a few types.
    sketch_template = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {HLL_PRECISION})"
    )
    sketches = per_column(
        table.withColumn("_month", month),
        columns,
        {"sketch": sketch_template},
        ["_month"],
    )
    return sketches.select(col("_month").alias("month"), "column_name", "sketch")


def estimate_cardinality(sketches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts per month and for the whole table from the sketches alone."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return roll_up_by_month_and_table(sketches, columns, estimate.alias("distinct_est"))


def estimate_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate quantiles of the finite values of numeric columns, within a rank error of 0.1%.

    Each ``value`` occurs in its column, ``value_num`` is exact, and a column without finite
    values produces no rows.
    """
    partial_sketches = per_column(
        table.select(
            _merge_group(),
            *[finite(top_level_column(name)).alias(name) for name in columns],
        ),
        columns,
        {
            "value_num": "count({0})",
            "sketch": f"kll_sketch_agg_double({{0}}, {KLL_SIZE})",
        },
        ["_merge_group"],
    )
    merged = (
        partial_sketches.filter(col("value_num") > 0)
        .groupBy("column_name")
        .agg(
            F.sum("value_num").alias("value_num"),
            expr(f"kll_merge_agg_double(sketch, {KLL_SIZE})").alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    zipped = arrays_zip(
        lit(list(percentiles)).alias("percent"), quantiles.alias("value")
    )
    return merged.select("column_name", "value_num", inline(zipped)).select(
        "column_name", "percent", "value_num", "value"
    )


def find_frequent_values(
    table: DataFrame, column: str, min_support: Fraction
) -> DataFrame:
    """Return values that make up at least ``min_support`` of non-null rows, with ``count_est``.

    The frequent-items sketch is sized so that it never underestimates, and overestimates by less
    than half the threshold. There are no false negatives, and no value below half the threshold
    is reported.
    """
    max_items_tracked = math.ceil(10 / min_support)
    partial_sketches = (
        table.select(_merge_group(), top_level_column(column).alias("item"))
        .filter(col("item").isNotNull())
        .groupBy("_merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    return (
        merged.select("total", inline(top_k))
        .filter(meets_min_ratio(col("count"), col("total"), min_support))
        .select(col("item").alias(column), col("count").alias("count_est"))
    )
