"""Precompute and store small table summaries that can be rolled up over any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldgauge.functions.names import top_level_column, exclude_names
from fieldgauge.operators.fill import fill_counts
from fieldgauge.operators.fill_trends import extract_month, roll_up_shards
from fieldgauge.operators.sketches import (
    estimate_cardinality,
    build_cardinality_sketches,
)
from fieldgauge.sources.files import replace_files


def store_and_roll_up_shards(
    df: DataFrame, day_column: str, slot_column: str, folder: str
) -> DataFrame:
    """Store fill counts per day and load slot; return their monthly and overall totals."""
    columns = exclude_names(df.columns, [day_column, slot_column])
    counts_df = replace_files(
        fill_counts(df, columns, [day_column, slot_column]), folder, "parquet"
    )
    return roll_up_shards(counts_df, day_column, columns)


def store_and_estimate_cardinality(
    df: DataFrame, columns: Sequence[str], day_column: str, folder: str
) -> DataFrame:
    """Store a sketch per month and column; return monthly and overall distinct count estimates."""
    sketches_df = build_cardinality_sketches(
        df, columns, extract_month(top_level_column(day_column))
    )
    return estimate_cardinality(replace_files(sketches_df, folder, "parquet"), columns)
