"""Null pattern analysis: find columns that are null in the same rows.

Every analysis here starts from one scan that counts rows per null mask. Real tables have far
fewer masks than rows, and all further work is done on the masks, weighted by their counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from fieldgauge.frames import join_skewed_aggregate, create_local_dataframe
from fieldgauge.functions.masks import NullMask
from fieldgauge.workspace import materialize

# Frequent sets grow by this many columns per step; a mask has up to 2**8 subsets in one step.
COLUMNS_PER_STEP = 8


def _count_null_masks(table: DataFrame, mask: NullMask) -> DataFrame:
    return table.groupBy(*mask.encode()).count()


def null_patterns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by their exact combination of null columns, listed in the order given."""
    mask = NullMask(columns)
    mask_counts = _count_null_masks(table, mask)
    total_rows = mask_counts.agg(F.sum("count")).scalar()
    return mask_counts.select(mask.null_names().alias("names"), "count").select(
        array_join("names", ",").alias("pattern"),
        size("names").alias("empty_column_num"),
        "count",
        (col("count") / total_rows).alias("share"),
    )


def null_cooccurrence(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each pair of columns, count the rows where each is null and where both are.

    ``overlap`` is the Jaccard index: rows where both are null divided by rows where either is.
    Each mask adds its bits to one co-occurrence matrix row per null column. Pairs are generated
    only when the aggregated matrix, whose size is fixed by the schema, is unpivoted.
    """
    mask = NullMask(columns)
    mask_counts = _count_null_masks(table, mask)
    # An all-null mask with a count of zero ensures that columns without nulls get a matrix row.
    zero_count_mask = create_local_dataframe(
        table.sparkSession, [[-1] * len(mask.words) + [0]], mask_counts.schema.toDDL()
    )
    matrix = mask.per_column(
        mask_counts.union(zero_count_mask).withColumn(
            "column_a", explode(mask.null_names())
        ),
        array(*mask.words),
        {"empty_both": "sum(bit_get(word, {0}) * count)"},
        by=["column_a"],
    ).withColumnRenamed("column_name", "column_b")
    # A column's null count is its diagonal entry, which is the maximum of its row and column.
    null_count_a, null_count_b = (
        F.max("empty_both")
        .over(Window.partitionBy(f"column_{side}"))
        .alias(f"empty_{side}")
        for side in "ab"
    )
    either_null_count = col("empty_a") + col("empty_b") - col("empty_both")
    return (
        matrix.select("column_a", "column_b", null_count_a, null_count_b, "empty_both")
        .filter(col("column_a") < col("column_b"))
        .withColumn("overlap", try_divide("empty_both", either_null_count))
    )


def find_frequent_null_sets(
    table: DataFrame,
    columns: Sequence[str],
    min_support: Fraction = Fraction(1, 50),
    max_null_rate: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find all column sets, of any size, that are all null in at least ``min_support`` of the rows.

    Columns with a null rate above ``max_null_rate`` are excluded: they would appear in every
    set without adding information.

    A set's count is the sum over the masks that contain it. Sets are built one mask word at a
    time: the word is expanded into its subsets, identical masks are aggregated, and infrequent
    prefixes are pruned, since no superset can be more frequent (the Apriori property). Columns
    with the fewest nulls are processed first to maximize pruning.
    """
    full_mask = NullMask(columns)
    mask_counts = materialize(_count_null_masks(table, full_mask), "null_masks")
    measures = {
        "total_num": "sum(count)",
        "empty_num": "sum(bit_get(word, {0}) * count)",
    }
    column_stats = full_mask.per_column(
        mask_counts, array(*full_mask.words), measures
    ).collect()
    total_rows = column_stats[0].total_num if column_stats else 0
    min_count = max(1, math.ceil(total_rows * min_support))
    null_counts = sorted((row.empty_num, row.column_name) for row in column_stats)
    candidates = [
        name
        for count, name in null_counts
        if min_count <= count <= total_rows * max_null_rate
    ]
    if not candidates:
        return create_local_dataframe(
            table.sparkSession, [], "column_set string, set_size int, count bigint"
        )

    mask = NullMask(candidates, COLUMNS_PER_STEP)
    is_frequent = col("count") >= min_count
    decoded = full_mask.decode(mask_counts, candidates, "count AS _rows")
    itemsets = decoded.groupBy(*mask.encode()).agg(F.sum("_rows").alias("count"))
    for step, word in enumerate(mask.words[:-1], start=1):
        expanded = materialize(_expand_submasks(itemsets, word, mask), "null_sets")
        expanded = expanded.withColumn("chosen", struct(*mask.words[:step]))
        frequent_prefixes = (
            expanded.groupBy("chosen").agg(_sum_counts()).filter(is_frequent)
        )
        itemsets = join_skewed_aggregate(
            expanded, frequent_prefixes.select("chosen"), "chosen", "left_semi"
        )
    itemsets = _expand_submasks(itemsets, mask.words[-1], mask).filter(is_frequent)
    return (
        itemsets.select(sort_array(mask.null_names()).alias("names"), "count")
        .filter(size("names") > 0)
        .select(
            array_join("names", ",").alias("column_set"),
            size("names").alias("set_size"),
            "count",
        )
    )


def _sum_counts() -> Column:
    return F.sum("count").alias("count")


def _expand_submasks(mask_counts: DataFrame, word: str, mask: NullMask) -> DataFrame:
    subset = col("subset")
    return (
        mask_counts.withColumn("subset", explode(sequence(lit(0), word)))
        .filter(subset.bitwiseAND(col(word)) == subset)
        .withColumn(word, subset)
        .groupBy(*mask.words)
        .agg(_sum_counts())
    )
