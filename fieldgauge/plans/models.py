"""Models of missing data in the warehouse. 20% of IDs are held out of training for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from fieldgauge.functions.names import exclude_names
from fieldgauge.operators import clustering, models
from fieldgauge.plans.warehouse import LOAD_COLUMNS, read_table


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % 5 == 0


def predict_missing_income(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each policy's probability of missing income from its source, branch, type and age."""
    categorical_features = [
        col(name) for name in ("source_system", "branch_code", "type_id")
    ]
    categorical_features.append(models.bucketize(col("age"), 10))
    predictions_df = models.predict_missing_probability(
        read_table(spark, folder, "policies"),
        "annual_income",
        categorical_features,
        _is_held_out("policy_id"),
    )
    return predictions_df.select("policy_id", "held_out", "is_missing", "probability")


def impute_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing premiums from each policy's coverage and terms."""
    categorical_features = [
        col("type_id"),
        col("term_months"),
        models.bucketize(col("age"), 5),
        rint(col("discount_rate") * 100),
    ]
    numeric_features = [col("sum_insured")]
    policies_df = read_table(spark, folder, "policies")
    imputed_df = models.impute(
        policies_df,
        "premium",
        categorical_features,
        numeric_features,
        _is_held_out("policy_id"),
    )
    return imputed_df.select("policy_id", "held_out", "premium", "predicted", "filled")


def cluster_branch_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Group branches into four clusters by their column fill rates."""
    policies_df = read_table(spark, folder, "policies")
    columns = exclude_names(policies_df.columns, ["branch_code", *LOAD_COLUMNS])
    return clustering.cluster_by_fill(policies_df, "branch_code", columns)


def predict_column_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each catalog column's type and flag mismatches with its declared type."""
    return models.flag_type_mismatches(
        read_table(spark, folder, "columns_v2"), _is_held_out("cd_id")
    )
