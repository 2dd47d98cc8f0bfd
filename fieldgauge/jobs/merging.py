"""Merge batches into stored results incrementally, without reprocessing earlier batches.

A merge writes only the batch's changes and records them under its batch id. As a result, cost
scales with the batch rather than the table, a failed merge leaves the stored table intact, and
resubmitting a batch is idempotent. Each function returns the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fieldgauge.functions.names import quote
from fieldgauge.operators.fill import fill_counts
from fieldgauge.operators.people import get_latest_records, parse_json_people
from fieldgauge.operators.words import word_counts
from fieldgauge.sources.parts import PARTS_PER_REWRITE, IncrementalTable, PartFolder
from fieldgauge.workspace import ScratchSpace

_QUARANTINE_SCHEMA = "line_id bigint, line string"


def merge_fill_counts(
    df: DataFrame,
    load_number: int,
    folder: str,
    partition_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a load's fill counts to per-partition totals; late-arriving rows update old partitions."""

    def sum_counts(parts_df: DataFrame, _: int) -> DataFrame:
        return parts_df.groupBy(quote(partition_column), "column_name").agg(
            F.sum("total_num").alias("total_num"),
            F.sum("unempty_num").alias("unempty_num"),
            F.max("last_load").alias("last_load"),
        )

    counts_df = fill_counts(df, columns, [partition_column]).withColumn(
        "last_load", lit(load_number)
    )
    table = IncrementalTable(
        df.sparkSession, folder, counts_df.schema.toNullable().toDDL(), sum_counts
    )
    table.add(f"load {load_number}", counts_df)
    return table.read()


def merge_word_counts(
    lines_df: DataFrame,
    batch_id: str,
    folder: str,
    column: str = "line",
    parts_per_rewrite: int = PARTS_PER_REWRITE,
) -> DataFrame:
    """Add a batch's word counts to the totals; ``added_num`` is the latest batch's increment."""

    def sum_counts(parts_df: DataFrame, latest_part: int) -> DataFrame:
        added_count = F.sum(
            when(col("_part") == latest_part, col("added_num")).otherwise(0)
        )
        return parts_df.groupBy("word").agg(
            F.sum("count").alias("count"), added_count.alias("added_num")
        )

    schema = "word string, count bigint, added_num bigint"
    table = IncrementalTable(
        lines_df.sparkSession, folder, schema, sum_counts, parts_per_rewrite
    )
    table.add(
        batch_id, word_counts(lines_df, column).withColumn("added_num", col("count"))
    )
    return table.read()


def merge_people(
    lines_df: DataFrame, batch_id: str, folder: str, quarantine: str
) -> DataFrame:
    """Upsert JSON lines (line_id, line) into a table of the latest record for each name.

    A late-arriving older record never replaces a newer one. Lines without a valid record are
    written to the ``quarantine`` folder; read it with :func:`people_quarantine`.
    """
    spark = lines_df.sparkSession
    schema = "name string, age int, updated_at timestamp_ntz, line_id bigint"
    table = IncrementalTable(
        spark, folder, schema, lambda parts_df, _: get_latest_records(parts_df)
    )
    if table.has(batch_id):
        return table.read()
    rejected_line = when(~col("is_record"), col("line")).alias("line")
    record_columns = ("name", "age", "updated_at", "line_id")
    with ScratchSpace(spark, "people") as scratch:
        # Parsing is the expensive step, so materialize it once for both outputs.
        parsed_df = scratch.store(
            parse_json_people(lines_df).select(
                *record_columns, "is_record", rejected_line
            )
        )
        rejected_df = parsed_df.filter("NOT is_record").select("line_id", "line")
        PartFolder(spark, quarantine, _QUARANTINE_SCHEMA).add(batch_id, rejected_df)
        table.add(batch_id, get_latest_records(parsed_df.filter("is_record")))
    return table.read()


def people_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return the lines quarantined by :func:`merge_people` across all batches."""
    return PartFolder(spark, quarantine, _QUARANTINE_SCHEMA).read()
