"""Duplicate detection and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from fieldgauge.frames import prepend_literal_columns, union_all
from fieldgauge.functions.measures import sum_or_zero
from fieldgauge.functions.names import quote, top_level_column
from fieldgauge.operators.fill import row_count
from fieldgauge.workspace import materialize


def summarize_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row counting total rows, distinct rows, distinct keys and keys with conflicting rows.

    Rows are compared by value, not by hash; null equals null and NaN equals NaN. The first pass
    reads only the key columns. A row with a unique key is already distinct, so only rows with
    duplicate keys, usually a few percent, are compared in full. Grouping those by all columns
    spreads a hot key across partitions.
    """
    keyed_df = df.withColumn("_key", struct(*map(quote, key_columns)))
    duplicate_keys_df = materialize(
        keyed_df.groupBy("_key").count().filter("count > 1").drop("count"), "keys"
    )
    key_counts_df = (
        keyed_df.join(duplicate_keys_df, "_key", "left_semi")
        .groupBy(*map(quote, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*map(quote, key_columns))
        .agg(F.sum("_copies").alias("_copies"), count("*").alias("_variants"))
    )
    rows_per_key = col("_copies")
    distinct_rows_per_key = col("_variants")
    total = col("total_num")
    duplicate_counts_df = key_counts_df.agg(
        sum_or_zero(rows_per_key - distinct_rows_per_key).alias("repeated_rows"),
        sum_or_zero(rows_per_key - 1).alias("repeated_keys"),
        count_if(distinct_rows_per_key > 1).alias("conflict_num"),
    )
    return duplicate_counts_df.withColumn("total_num", row_count(df).scalar()).select(
        total,
        (total - col("repeated_rows")).alias("distinct_num"),
        (total - col("repeated_keys")).alias("key_num"),
        "conflict_num",
    )


def summarize_foreign_key(
    df: DataFrame, column: str, target: DataFrame, target_column: str
) -> DataFrame:
    """Return one row counting the null, matched and orphaned values of a foreign key.

    Both sides are unioned and grouped by value instead of joined. This takes one shuffle of
    partially aggregated values and avoids join fan-out on hot or duplicate keys.
    """
    foreign_keys_df = df.select(
        top_level_column(column).alias("value"), lit(True).alias("is_use")
    )
    target_keys_df = target.select(top_level_column(target_column), lit(False))
    key_counts_df = (
        foreign_keys_df.union(target_keys_df)
        .groupBy("value")
        .agg(count_if("is_use").alias("uses"), bool_or(~col("is_use")).alias("found"))
    )
    is_not_null = col("value").isNotNull()
    is_orphan = is_not_null & ~col("found")
    return key_counts_df.agg(
        sum_or_zero("uses").alias("total_num"),
        sum_or_zero(when(~is_not_null, col("uses"))).alias("empty_num"),
        sum_or_zero(when(is_not_null & col("found"), col("uses"))).alias("matched_num"),
        sum_or_zero(when(is_orphan, col("uses"))).alias("orphan_num"),
        count_if(is_orphan).alias("orphan_key_num"),
    )


def build_foreign_key_report(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Summarise (table, column, target table) foreign keys; both tables use the same column name."""
    return union_all(
        prepend_literal_columns(
            summarize_foreign_key(tables[table], column, tables[target_table], column),
            table_name=table,
            column_name=column,
        )
        for table, column, target_table in foreign_keys
    )
