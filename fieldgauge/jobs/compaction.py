"""Compact the small files that repeated appends leave in a partitioned folder.

All eligible partitions are rewritten in one job to a staging location next to the folder. They are
swapped in one partition at a time, and only if their row and null counts match the originals. The
old files are kept in the hidden sibling ``_<name>.history``. Assumes a single writer per folder.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    pmod,
    replace,
    substr,
    substring_index,
    url_decode,
    xxhash64,
)

from fieldgauge.frames import create_local_dataframe
from fieldgauge.functions.names import quote, generate_unique_column_name
from fieldgauge.operators.fill import fill_counts
from fieldgauge.sources import filesystem
from fieldgauge.workspace import materialize

SMALL_FILE_BYTES = 16_000_000
TARGET_FILE_BYTES = 256_000_000

_RUN_SUFFIX = "-compaction"


class CompactionError(RuntimeError):
    """Raised when the rewritten files do not match the originals; the folder is left unchanged."""


def compact_folder(
    spark: SparkSession,
    folder: str,
    file_format: str,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact ORC or Parquet partitions that have multiple files averaging under ``small_bytes``.

    Each gets at most one file per ``target_bytes``; other partitions are untouched. Returns a row
    per partition: its relative ``partition`` path, files_before, bytes_before, whether it was
    ``compacted``, and files_after. An interrupted run is recovered by the next one.
    """
    folder = filesystem.qualify_path(spark, folder)
    _recover_interrupted_runs(spark, folder)
    needs_compaction = (col("files") > 1) & (col("bytes") < small_bytes * col("files"))
    before_df = materialize(
        _list_partitions(spark, folder).withColumn("compacted", needs_compaction),
        "partitions",
    )
    if chosen := before_df.filter("compacted").collect():
        run = filesystem.new_history_path(spark, folder) + _RUN_SUFFIX
        swaps = _rewrite_partitions(spark, chosen, file_format, target_bytes, run)
        filesystem.create_file(spark, f"{run}/swaps", json.dumps(swaps).encode())
        for live_path, backup_path, staged_path in swaps:
            filesystem.move(spark, live_path, backup_path)
            filesystem.move(spark, staged_path, live_path)
        filesystem.create_file(spark, f"{run}/finished")
    after_df = _list_partitions(spark, folder).select(
        "path", col("files").alias("files_after")
    )
    return before_df.join(materialize(after_df, "partitions"), "path").select(
        substr("path", lit(len(folder) + 2)).alias("partition"),
        col("files").alias("files_before"),
        col("bytes").alias("bytes_before"),
        "compacted",
        "files_after",
    )


def compact_and_audit(
    spark: SparkSession, folder: str, file_format: str, **sizes: int
) -> DataFrame:
    """Compact a folder partitioned by a single column, then audit it with a full scan.

    Returns the statistics from :func:`compact_folder` with that column's value as ``partition``,
    plus each partition's current row count (``total_num``) and null count (``empty_cell_num``).
    """
    stats_df = compact_folder(spark, folder, file_format, **sizes)
    if stats_df.isEmpty():
        return stats_df.selectExpr("*", "0L AS total_num", "0L AS empty_cell_num")
    df = spark.read.load(
        folder, file_format, recursiveFileLookup=True, mergeSchema=True
    )
    partition_column = generate_unique_column_name(df, "place")
    partition_dir = substring_index(
        _get_parent_path(col("_metadata.file_path")), "/", -1
    )
    counts_df = fill_counts(
        df.withColumn(partition_column, partition_dir), by=[partition_column]
    )
    audit_df = counts_df.groupBy(
        _unescape_path_name(col(partition_column)).alias("partition")
    ).agg(
        F.max("total_num").alias("total_num"),
        F.sum(col("total_num") - col("unempty_num")).alias("empty_cell_num"),
    )
    partition_value = _unescape_path_name(substring_index("partition", "=", -1))
    return stats_df.join(audit_df, "partition").withColumn("partition", partition_value)


def _get_parent_path(path: Column) -> Column:
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def _unescape_path_name(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """List the folders containing data files, by ``path`` and ``uri``, without opening any file."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    path = _get_parent_path(col("path"))
    uri = _get_parent_path(col("_metadata.file_path"))
    files_by_partition = files_df.groupBy(path.alias("path"), uri.alias("uri"))
    return files_by_partition.agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _rewrite_partitions(
    spark: SparkSession,
    chosen: Sequence[Row],
    file_format: str,
    target_bytes: int,
    run: str,
) -> list[tuple[str, str, str]]:
    """Write and validate compacted files; return each partition's live, backup and staged path."""
    paths = [filesystem.escape_glob(partition.path) for partition in chosen]
    df = spark.read.load(paths, file_format, recursiveFileLookup=True, mergeSchema=True)
    uri_column, index_column, file_count_column = (
        generate_unique_column_name(df, name) for name in ("uri", "number", "files")
    )
    plan_df = create_local_dataframe(
        spark,
        [
            (partition.uri, index, -(-partition.bytes // target_bytes))
            for index, partition in enumerate(chosen)
        ],
        f"{uri_column} string, {index_column} int, {file_count_column} bigint",
    )
    source_column = generate_unique_column_name(df, "source")
    source_df = df.withColumn(source_column, col("_metadata.file_path"))
    source_df = source_df.join(
        plan_df, _get_parent_path(col(source_column)) == col(uri_column)
    )
    output_columns = [*map(quote, df.columns), index_column]
    compacted_df = source_df.repartition(
        index_column, pmod(xxhash64(source_column), file_count_column)
    ).select(output_columns)
    compacted_df.write.partitionBy(index_column).save(f"{run}/new", file_format)

    written_df = spark.read.load(f"{run}/new", file_format, compacted_df.schema)
    old_counts_df, new_counts_df = (
        fill_counts(side_df.select(output_columns), by=[index_column])
        for side_df in (source_df, written_df)
    )
    if (
        mismatch := old_counts_df.union(new_counts_df)
        .groupBy(old_counts_df.columns)
        .count()
        .filter("count <> 2")
        .first()
    ):
        raise CompactionError(
            f"{chosen[mismatch[index_column]].path} changed while it was rewritten"
        )
    swaps = [
        (partition.path, f"{run}/old/{index}", f"{run}/new/{index_column}={index}")
        for index, partition in enumerate(chosen)
    ]
    return [swap for swap in swaps if filesystem.exists(spark, swap[2])]


def _recover_interrupted_runs(spark: SparkSession, folder: str) -> None:
    """Complete swaps interrupted between their two moves; unstarted swaps need no recovery."""
    history_folder = filesystem.get_history_folder(spark, folder)
    for run_name in filesystem.list_names(spark, history_folder):
        run = f"{history_folder}/{run_name}"
        run_entries = (
            filesystem.list_names(spark, run) if run_name.endswith(_RUN_SUFFIX) else []
        )
        if "swaps" not in run_entries or "finished" in run_entries:
            continue
        for live_path, backup_path, staged_path in json.loads(
            spark.read.text(f"{run}/swaps").first().value
        ):
            # Move files individually, since an append may have recreated the partition folder.
            for file_name in (
                filesystem.list_names(spark, staged_path)
                if filesystem.exists(spark, backup_path)
                else []
            ):
                filesystem.move(
                    spark, f"{staged_path}/{file_name}", f"{live_path}/{file_name}"
                )
        filesystem.create_file(spark, f"{run}/finished")
