"""Data quality gates that validate a load before downstream jobs run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldgauge.jobs import gates
from fieldgauge.jobs.loading import CacheMode, reload_staging_table
from fieldgauge.operators.arrivals import summarize_late_arrivals
from fieldgauge.plans.warehouse import (
    DAY,
    split_by_arrival_time,
    open_store,
    read_table,
)
from fieldgauge.sources.tables import ManagedTable
from fieldgauge.workspace import new_database

# A policy cannot be billed without these.
REQUIRED_COLUMNS = ("holder_id", "type_id", "branch_code", "premium", "start_date")


def readiness_gate(
    spark: SparkSession, folder: str, min_rows: int = gates.MIN_ROWS, wait: bool = False
) -> DataFrame:
    """Check that the insurance tables have enough rows for downstream jobs, optionally waiting."""
    count_rows = partial(gates.stored_row_count, open_store(spark, folder), "insure")
    row_counters = {
        name: partial(count_rows, name)
        for name in ("policy_type", "policies", "claims")
    }
    readiness_check = gates.wait_until_ready if wait else gates.check_readiness
    return readiness_check(row_counters, min_rows)


def partition_settling_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report the arrival lag in days for each daily partition of the policies."""
    return summarize_late_arrivals(
        read_table(spark, folder, "policies"), DAY, "loaded_at"
    )


def required_columns_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish policy partitions that pass the completeness check and return each day's result."""
    database = new_database(spark, "gate")
    return gates.publish_complete_partitions(
        read_table(spark, folder, "policies"),
        DAY,
        REQUIRED_COLUMNS,
        published=ManagedTable(spark, database, "policies"),
        quarantine=ManagedTable(spark, database, "policies_quarantine"),
    )


def staging_table_reload(
    spark: SparkSession, folder: str, cache: CacheMode | None = None
) -> DataFrame:
    """Stage the claims in two batches, retain only open claims and return the audit trail."""
    database = new_database(spark, "staging")
    return reload_staging_table(
        staging=ManagedTable(spark, database, "claims_staging"),
        holding=ManagedTable(spark, database, "claims_open"),
        loads=split_by_arrival_time(
            read_table(spark, folder, "claims"), "loaded_at", ["2025-02-01"]
        ),
        keep=col("closed_at").isNull(),
        audited="amount",
        cache=cache,
    )
