"""Completeness analyses of policies and claims by column, time period and entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldgauge.frames import prepend_literal_columns, union_all
from fieldgauge.functions.names import exclude_names
from fieldgauge.jobs.merging import merge_fill_counts
from fieldgauge.jobs.summaries import store_and_roll_up_shards
from fieldgauge.operators import by_sql, entities, fill, fill_trends
from fieldgauge.operators import null_patterns as patterns
from fieldgauge.operators.footers import footer_fill_counts
from fieldgauge.plans.warehouse import (
    DAY,
    LOAD_COLUMNS,
    SLOT,
    split_by_arrival_time,
    read_table,
    get_table_path,
)
from fieldgauge.workspace import materialize, new_folder

PERSONAL_COLUMNS = (
    "address",
    "age",
    "annual_income",
    "email",
    "holder_name",
    "occupation",
    "phone",
)

# Sorts a policy's rows from oldest to newest; load time breaks ties on duplicate version numbers.
VERSION_ORDER = ("version_no", "loaded_at")


def _read_policies(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Return the policies and the names of the columns populated by source systems."""
    policies_df = read_table(spark, folder, "policies")
    return policies_df, exclude_names(policies_df.columns, LOAD_COLUMNS)


def column_null_counts(
    spark: SparkSession, folder: str, table: str = "policies"
) -> DataFrame:
    """Count nulls in every column of a table without using the catalog."""
    return fill.profile_nulls(read_table(spark, folder, table))


def fill_counts_from_footers(
    spark: SparkSession, folder: str, table: str = "policies"
) -> DataFrame:
    """Compute fill counts from Parquet footer statistics, scanning only nested columns."""
    return fill.with_fill_rate(footer_fill_counts(spark, get_table_path(folder, table)))


def sampled_fill_estimate(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate fill rates from a random sample of the policies."""
    return fill.estimate_fill_rates(*_read_policies(spark, folder), fraction, seed)


def effective_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile string column completeness, treating blanks and placeholders as missing."""
    return union_all(
        prepend_literal_columns(
            fill.profile_effective_fill(read_table(spark, folder, name)),
            table_name=name,
        )
        for name in ("policies", "claims")
    )


def nested_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fill counts within the struct and array columns of the policies."""
    return fill.profile_nested_fill(read_table(spark, folder, "policies"))


def fill_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each column's fill rate per daily partition."""
    return fill.with_fill_rate(
        fill.fill_counts(*_read_policies(spark, folder), by=[DAY])
    )


def fill_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a column's fill rate drops 20% below that of the preceding week."""
    return fill_trends.detect_fill_drops(
        fill.fill_counts(*_read_policies(spark, folder), by=[DAY]), DAY
    )


def fill_drop_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each daily drop in a column's fill rate to a source system."""
    policies_df, columns = _read_policies(spark, folder)
    counts_df = fill.fill_counts(policies_df, columns, by=[DAY, "source_system"])
    return fill_trends.attribute_fill_drops(
        materialize(counts_df, "source_counts"), DAY, "source_system"
    )


def fill_rollup_from_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Store counts per half-day shard and roll them up into monthly and table-level fill rates."""
    policies_df = read_table(spark, folder, "policies")
    return store_and_roll_up_shards(
        policies_df, DAY, SLOT, new_folder(spark, "shard_counts")
    )


def fill_counts_late_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge three monthly batches into per-partition fill counts, then replay the last batch."""
    policies_df, columns = _read_policies(spark, folder)
    batches = split_by_arrival_time(
        policies_df, "loaded_at", ["2025-02-01", "2025-03-01"]
    )
    counts_path = new_folder(spark, "partition_counts")
    for batch_id, batch_df in enumerate(batches, start=1):
        merge_fill_counts(batch_df, batch_id, counts_path, DAY, columns)
    return merge_fill_counts(batches[-1], len(batches), counts_path, DAY, columns)


def fill_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Report personal data completeness per policyholder, including fields never populated."""
    policies_df = read_table(spark, folder, "policies")
    holders_df = entities.fill_by_owner(
        policies_df, "holder_id", "policy_id", PERSONAL_COLUMNS
    )
    return holders_df.withColumnRenamed("item_num", "policy_num")


def fill_current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Report fill counts of current policy versions and the nulls older versions could backfill."""
    policies_df, columns = _read_policies(spark, folder)
    counts_df = entities.current_version_fill(
        policies_df, "policy_id", VERSION_ORDER, columns
    )
    return counts_df.withColumnRenamed("entity_num", "policy_num")


def recovered_contact_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each policy's latest non-null name, phone and email across all of its versions."""
    policies_df = read_table(spark, folder, "policies")
    columns = ["holder_name", "phone", "email"]
    return entities.coalesce_latest_values(
        policies_df, "policy_id", VERSION_ORDER, columns
    )


def null_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count policies by their exact combination of null columns."""
    return patterns.null_patterns(*_read_policies(spark, folder))


def null_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each pair of columns is null in the same row."""
    return patterns.null_cooccurrence(*_read_policies(spark, folder))


def frequent_null_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all sets of columns that are null together in at least 2% of the policies."""
    return patterns.find_frequent_null_sets(*_read_policies(spark, folder))


def null_rows_by_sql(
    spark: SparkSession,
    folder: str,
    column: str = "premium",
    source_system: str = "partner",
) -> DataFrame:
    """Return one source system's policies where ``column`` is null, for report drill-down."""
    policies_df = read_table(spark, folder, "policies")
    output_columns = ["policy_id", "version_no", "branch_code", DAY]
    return by_sql.find_null_rows(
        policies_df, column, ("source_system", source_system), output_columns
    )
