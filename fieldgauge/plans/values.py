"""Column value profiling and key integrity checks for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from fieldgauge.frames import prepend_literal_columns, union_all
from fieldgauge.functions.names import get_columns_by_type, exclude_names
from fieldgauge.jobs.counting import count_values
from fieldgauge.jobs.summaries import store_and_estimate_cardinality
from fieldgauge.jobs.validity import ValidationRule, publish_validity_report
from fieldgauge.operators import integrity, relations, sketches, values
from fieldgauge.parallelism import map_as_completed
from fieldgauge.plans.warehouse import (
    DAY,
    LOAD_COLUMNS,
    TABLES_BY_DATABASE,
    read_table,
    read_tables,
    get_table_path,
)
from fieldgauge.workspace import new_database, new_folder

# NaN compares greater than every number, so rules with an upper bound need no separate NaN check.
VALIDITY_RULES = (
    ValidationRule("policies", "age_range", "age BETWEEN 0 AND 120"),
    ValidationRule(
        "policies", "income_sign", "annual_income >= 0 AND NOT isnan(annual_income)"
    ),
    ValidationRule("policies", "date_order", "cancel_date >= start_date"),
    ValidationRule("claims", "amount_sign", "amount >= 0"),
    ValidationRule("claims", "paid_within_amount", "paid_amount <= double(amount)"),
)

# The expected unique key of each table; uniqueness is not enforced.
EXPECTED_UNIQUE_KEYS = {
    "policies": ("policy_id", "version_no"),
    "claims": ("claim_id",),
    "user_scores": ("score_id",),
}

# (child table, key column, parent table); the column has the same name in both tables.
FOREIGN_KEYS = (
    ("claims", "policy_id", "policies"),
    ("claims", "holder_id", "policies"),
    ("policies", "type_id", "policy_type"),
)

# String columns expected to follow a single format.
FORMATTED_COLUMNS = {"policies": ("phone",), "claims": ("reported_on", "bill_no")}


def value_count_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value counts for the first column of the score feed."""
    return count_values(spark, get_table_path(folder, "user_scores"), "parquet")


def value_count_any_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute value counts for selected numeric, date and boolean policy columns, as strings."""
    columns = ["holder_id", "age", "premium", "start_date", "auto_renew"]
    return values.count_values_as_strings(
        read_table(spark, folder, "policies"), columns
    )


def column_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values of each string column in the policies."""
    return values.get_top_values(read_table(spark, folder, "policies"))


def column_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct counts and ranges for string, integer and date policy columns."""
    return values.profile_values(read_table(spark, folder, "policies"))


def text_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the format patterns of phone numbers, dates and bill numbers."""
    return union_all(
        prepend_literal_columns(
            values.count_text_patterns(read_table(spark, folder, name), columns),
            table_name=name,
        )
        for name, columns in FORMATTED_COLUMNS.items()
    )


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much duplicate rows and duplicate keys inflate each table's row count."""

    def summarize_table(name: str) -> DataFrame:
        return integrity.summarize_duplicates(
            read_table(spark, folder, name), EXPECTED_UNIQUE_KEYS[name]
        )

    summaries = map_as_completed(spark, summarize_table, EXPECTED_UNIQUE_KEYS)
    return union_all(
        prepend_literal_columns(summary_df, table_name=name)
        for name, summary_df in summaries
    )


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, matched and orphaned values of each foreign key."""
    table_names = {
        name for child, _, parent in FOREIGN_KEYS for name in (child, parent)
    }
    return integrity.build_foreign_key_report(
        read_tables(spark, folder, table_names), FOREIGN_KEYS
    )


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of string and integer policy columns, per month and overall."""
    policies_df = read_table(spark, folder, "policies")
    columns = exclude_names(
        get_columns_by_type(policies_df, StringType, IntegralType), LOAD_COLUMNS
    )
    return store_and_estimate_cardinality(
        policies_df, columns, DAY, new_folder(spark, "sketches")
    )


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the numeric policy measures."""
    columns = ["age", "annual_income", "sum_insured", "premium", "discount_rate"]
    return sketches.estimate_quantiles(read_table(spark, folder, "policies"), columns)


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find functional dependencies between claim columns and count the nulls each could fill."""
    return relations.dependencies(read_table(spark, folder, "claims"))


def join_key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate join keys between the insurance tables based on value overlap."""
    return relations.find_value_overlaps(
        read_tables(spark, folder, TABLES_BY_DATABASE["insure"])
    )


def validity_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count pass, fail and unknown results per policy and claim rule, and store failing rows."""
    tables = read_tables(spark, folder, {rule.table for rule in VALIDITY_RULES})
    return publish_validity_report(
        tables, VALIDITY_RULES, new_database(spark, "validity")
    )
