"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest

from fieldgauge.frames import join_skewed_aggregate
from fieldgauge.plans import discover_plans
from fieldgauge.session import temporary_settings
from tests.support import get_executed_plan


def get_executed_plan_by_name(spark, data_dir, name):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_executed_plan(discover_plans()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "column_null_counts",
        "fill_by_partition",
        "fill_current_versions",
        "nested_fill_report",
        "null_patterns",
        "null_cooccurrence",
        "column_top_values",
        "column_value_profile",
        "column_dependencies",
        "json_field_saturation",
        "top_words_per_day",
    ],
)
def test_table_is_scanned_once_and_partially_aggregated_before_shuffle(
    spark, data_dir, name
):
    above_scan, _ = get_executed_plan_by_name(spark, data_dir, name).split("FileScan")
    assert "partial_" in above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize("name", ["suffix_names", "pairs_to_rows", "line_to_words"])
def test_sql_functions_avoid_python_udfs_joins_and_shuffles(spark, data_dir, name):
    assert not re.search(
        "Python|Join|Exchange", get_executed_plan_by_name(spark, data_dir, name)
    )


@pytest.mark.parametrize("name", ["row_count_by_name", "mean_score_by_name"])
def test_custom_aggregates_use_partial_aggregation_without_python_udfs(
    spark, data_dir, name
):
    after_shuffle, before_shuffle = get_executed_plan_by_name(
        spark, data_dir, name
    ).split("Exchange")
    assert "partial_" in before_shuffle
    assert "Python" not in after_shuffle + before_shuffle


@pytest.mark.parametrize("name", ["column_top_values", "top_words_per_day"])
def test_rankings_use_partial_window_group_limit(spark, data_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan_by_name(spark, data_dir, name)
    )


def test_drill_down_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan_by_name(spark, data_dir, "null_rows_by_sql")
    assert "IsNull(premium)" in plan
    assert "EqualTo(source_system,partner)" in plan
    assert "remark" not in plan


def test_join_to_aggregate_splits_skewed_partition(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS load"
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, settings):
        assert "skew=true" in get_executed_plan(
            join_skewed_aggregate(df, df.groupBy("key").count(), "key")
        )


@pytest.mark.parametrize("name", ["similar_schema_pairs", "schema_families"])
def test_similarity_does_not_rescan_source_table(spark, data_dir, name):
    assert "columns_v2" not in get_executed_plan_by_name(spark, data_dir, name)
