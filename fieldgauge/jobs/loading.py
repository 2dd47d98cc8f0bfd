"""Load delimited text into typed files, and reload a staging table with an audit trail."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession

from fieldgauge.frames import create_local_dataframe
from fieldgauge.operators.delimited import LineFormat
from fieldgauge.operators.fill import fill_counts
from fieldgauge.sources.files import append_files, read_files
from fieldgauge.sources.tables import ManagedTable

CacheMode = Literal["eager", "lazy"]


class BadLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def load_delimited(
    spark: SparkSession,
    source: str,
    target: str,
    line_format: LineFormat,
    file_format: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Parse text files into typed rows, append to an ORC or Parquet folder, and return its rows.

    Without a ``quarantine`` folder the load is strict: any malformed line fails it before anything
    is written. With one it is permissive and saves malformed lines there as text. They are written
    first, so a load is never visible without its rejected lines.
    """
    lines_df = read_files(spark, source, "text").selectExpr("value AS _line")
    malformed_df = line_format.bad_lines(lines_df, "_line")
    schema = line_format.schema
    if quarantine is not None:
        append_files(malformed_df, quarantine, "text")
    elif (malformed_row := malformed_df.first()) is not None:
        raise BadLineError(
            f"{source} has a line that is not ({schema.toDDL()}): {malformed_row[0]!r}"
        )
    append_files(
        line_format.good_records(lines_df, "_line").to(schema), target, file_format
    )
    return spark.read.load(target, file_format, schema)


def reload_staging_table(
    staging: ManagedTable,
    holding: ManagedTable,
    loads: Sequence[DataFrame],
    keep: Column,
    audited: str,
    cache: CacheMode | None = None,
) -> DataFrame:
    """Rebuild a staging table from ``loads``, then filter it to the rows that satisfy ``keep``.

    A table cannot be overwritten from itself, so the filtered rows are saved to ``holding`` before
    the staging table is truncated. Returns the audit trail: the staging table's row count and the
    ``audited`` column's null count after each step. ``cache`` caches the table during the reload.
    """
    audit_trail = []

    def record_audit_step(step_name: str) -> None:
        ((_, row_count, non_null_count),) = fill_counts(
            staging.read(), [audited]
        ).collect()
        audit_trail.append(
            (len(audit_trail) + 1, step_name, row_count, row_count - non_null_count)
        )

    staging.recreate(loads[0].schema)
    with staging.cached(lazy=cache == "lazy") if cache else nullcontext():
        record_audit_step("create")
        for load_df in loads:
            staging.append(load_df)
            record_audit_step("append")
        filtered_df = holding.replace(staging.read().filter(keep))
        staging.truncate()
        record_audit_step("truncate")
        staging.append(filtered_df)
        record_audit_step("reload")
    schema = "step_no int, step_name string, total_num bigint, empty_num bigint"
    return create_local_dataframe(staging.spark, audit_trail, schema)
