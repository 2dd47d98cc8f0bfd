"""Table layout and read helpers for the insurance warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldgauge.parallelism import map_as_completed
from fieldgauge.sources.stores import FolderStore

# The exported tables of each database. All databases share one export folder.
TABLES_BY_DATABASE = {
    "insure": ("policies", "claims", "policy_type"),
    "landing": ("word_lines", "people_lines", "people_json", "user_scores"),
    "shop": (
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
        "events",
        "documents",
        "embeddings",
    ),
}

# Columns added by the loader: the daily partition and the half-day slot. They do not reflect
# source data quality, so most profiles exclude them.
DAY, SLOT = LOAD_COLUMNS = ("pt", "hf")


def get_table_path(folder: str, name: str) -> str:
    """Return the Parquet path of an exported table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one exported table."""
    return spark.read.parquet(get_table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several exported tables, inferring their schemas concurrently."""
    return dict(map_as_completed(spark, partial(read_table, spark, folder), names))


def open_store(spark: SparkSession, folder: str) -> FolderStore:
    """Open the export folder as a store that jobs use to look up catalog tables."""
    return FolderStore(spark, folder, owners=TABLES_BY_DATABASE)


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split rows into one batch per exclusive cutoff date, plus a final batch of remaining rows."""
    batches, remaining_df = [], df
    for cutoff in cutoffs:
        is_before_cutoff = col(arrival_column) < lit(cutoff).cast("timestamp_ntz")
        batches.append(remaining_df.filter(is_before_cutoff))
        remaining_df = remaining_df.filter(
            ~is_before_cutoff | col(arrival_column).isNull()
        )
    return [*batches, remaining_df]
