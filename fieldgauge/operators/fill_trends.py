"""Fill rate trends over time, computed from fill counts without rescanning the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    isnull,
    row_number,
    substring,
    when,
)

from fieldgauge.frames import create_local_dataframe
from fieldgauge.functions.measures import exact, sum_or_zero
from fieldgauge.functions.names import quote, top_level_column
from fieldgauge.operators.fill import with_fill_rate

# Number of preceding partitions in the baseline, and the minimum fill rate drop to report.
LOOKBACK_PARTITIONS = 7
MIN_DROP = Fraction(1, 5)

_COUNT_COLUMNS = ("total_num", "unempty_num")


def extract_month(day: Column) -> Column:
    """Extract yyyyMM from a partition value in yyyyMMdd format."""
    return substring(day, 1, 6)


def roll_up_by_month_and_table(
    summaries_df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate summaries (``month``, ``column_name``, ...) at the month and table levels.

    Each of ``columns`` gets a table-level row even if it has no summaries. To ensure this, the
    input to the aggregates includes one extra row of nulls per column.
    """
    names_df = create_local_dataframe(
        summaries_df.sparkSession, [[name] for name in columns], "column_name string"
    )
    rollup_df = (
        summaries_df.unionByName(names_df, allowMissingColumns=True)
        .groupingSets(
            [["column_name", "month"], ["column_name"]], "column_name", "month"
        )
        .agg((grouping("month") == 1).alias("whole"), *aggregates)
        .filter(col("whole") | col("month").isNotNull())
    )
    return rollup_df.select(
        when(col("whole"), "table").otherwise("month").alias("level"),
        when(col("whole"), "all").otherwise(col("month")).alias("period"),
        "*",
    ).drop("whole", "month")


def roll_up_shards(
    shard_counts_df: DataFrame, day_column: str, columns: Sequence[str]
) -> DataFrame:
    """Roll up shard fill counts to the month and table levels, weighting rates by row count."""
    return with_fill_rate(
        roll_up_by_month_and_table(
            shard_counts_df.withColumn(
                "month", extract_month(top_level_column(day_column))
            ),
            columns,
            count("total_num").alias("shard_num"),
            sum_or_zero("total_num").alias("total_num"),
            sum_or_zero("unempty_num").alias("unempty_num"),
        )
    )


def detect_fill_drops(
    counts_df: DataFrame,
    partition_column: str,
    lookback: int = LOOKBACK_PARTITIONS,
    min_drop: Fraction = MIN_DROP,
) -> DataFrame:
    """Return partitions where a column's fill rate is at least ``min_drop`` below its baseline.

    The baseline, ``base_rate``, is the row-weighted rate of the ``lookback`` preceding partitions.
    The window runs over one row of counts per partition, so its size depends on the date range
    rather than the data volume.
    """
    baseline_df = _with_baseline_counts(counts_df, partition_column, lookback)
    total, filled, base_total, base_filled = (
        col(name) for name in ("total_num", "unempty_num", "base_total", "base_filled")
    )
    return baseline_df.filter(
        _is_below_baseline((filled, total), (base_filled, base_total), min_drop)
    ).select(
        top_level_column(partition_column),
        "column_name",
        "total_num",
        (filled / total).alias("fill_rate"),
        (base_filled / base_total).alias("base_rate"),
    )


def attribute_fill_drops(
    counts_df: DataFrame,
    partition_column: str,
    source_column: str,
    lookback: int = LOOKBACK_PARTITIONS,
    min_drop: Fraction = MIN_DROP,
) -> DataFrame:
    """Return the source that contributed most to each drop found by :func:`detect_fill_drops`.

    ``counts_df`` holds fill counts per partition and source. ``lost_num`` is the source's shortfall
    in non-null values against the table's baseline rate; summed over all sources, it gives the drop.
    ``rate_change`` is the change in the source's own rate, or null for a new source. A value near 0
    means the source did not degrade: its fill rate was already low and its share of rows grew.
    """
    keys = [quote(partition_column), "column_name"]
    totals_df = counts_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    drops_df = detect_fill_drops(totals_df, partition_column, lookback, min_drop).drop(
        "total_num"
    )
    sources_df = _with_baseline_counts(
        counts_df, partition_column, lookback, quote(source_column)
    )
    source_rate = col("unempty_num") / col("total_num")
    shortfall = col("total_num") * col("base_rate") - col("unempty_num")
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("lost_num"), quote(source_column)
    )
    return (
        sources_df.join(drops_df, [partition_column, "column_name"])
        .select(
            *keys,
            "fill_rate",
            "base_rate",
            quote(source_column),
            source_rate.alias("source_rate"),
            shortfall.alias("lost_num"),
            (source_rate - col("base_filled") / col("base_total")).alias("rate_change"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .drop("rank")
    )


def compare_fill_reports(
    before_df: DataFrame, after_df: DataFrame, min_change: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Compare two reports' fill counts, keyed by table_name and column_name.

    Returns columns that were added or removed (``change`` is 'appeared' or 'vanished') and columns
    whose fill rate changed by at least ``min_change`` ('emptier' or 'fuller').
    """
    join_keys = ["table_name", "column_name"]

    def select_counts(report_df: DataFrame, suffix: str) -> DataFrame:
        # Treat an empty table as 100% filled, as if it had a single non-null row.
        total, filled = (
            when(col("total_num") == 0, 1).otherwise(col(name))
            for name in _COUNT_COLUMNS
        )
        return report_df.select(
            *join_keys, total.alias(f"total_{suffix}"), filled.alias(f"filled_{suffix}")
        )

    old_counts, new_counts = (
        (col(f"filled_{suffix}"), col(f"total_{suffix}")) for suffix in ("old", "new")
    )
    change = (
        when(isnull("total_old"), "appeared")
        .when(isnull("total_new"), "vanished")
        .when(_is_below_baseline(new_counts, old_counts, min_change), "emptier")
        .when(_is_below_baseline(old_counts, new_counts, min_change), "fuller")
    )
    return (
        select_counts(before_df, "old")
        .join(select_counts(after_df, "new"), join_keys, "full")
        .withColumn("change", change)
        .filter(col("change").isNotNull())
        .selectExpr(
            *join_keys,
            "filled_old / total_old AS rate_before",
            "filled_new / total_new AS rate_after",
            "change",
        )
    )


def _is_below_baseline(
    counts: Sequence[Column], baseline: Sequence[Column], min_drop: Fraction
) -> Column:
    """Check with exact arithmetic if a (filled, total) rate is at least ``min_drop`` below baseline."""
    (filled, total), (base_filled, base_total) = map(exact, counts), map(
        exact, baseline
    )
    difference = base_filled * total - filled * base_total
    return difference * min_drop.denominator >= base_total * total * min_drop.numerator


def _with_baseline_counts(
    counts_df: DataFrame, partition_column: str, lookback: int, *group_keys: str
) -> DataFrame:
    window = Window.partitionBy("column_name", *group_keys).orderBy(
        top_level_column(partition_column)
    )
    total, filled = (
        F.sum(name).over(window.rowsBetween(-lookback, -1)) for name in _COUNT_COLUMNS
    )
    return counts_df.withColumns({"base_total": total, "base_filled": filled})
