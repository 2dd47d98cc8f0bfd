"""Tests for models and clustering on synthetic data with known results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr, lit

from fieldgauge.operators import clustering, models
from tests.support import collect_sorted_rows

HELD_OUT_CONDITION = "id % 5 = 0"


def test_missing_probability_learns_only_from_training_rows(spark):
    def predict_by_source(held_out_income):
        df = spark.range(3000).selectExpr(
            "id",
            "if(id = 0, 'unseen', array('web', 'app', NULL)[id % 3]) AS source",
            f"CASE WHEN {HELD_OUT_CONDITION} THEN {held_out_income} WHEN id % 3 = 0 THEN 1.0 END AS income",
        )
        scored_df = models.predict_missing_probability(
            df, "income", [col("source")], expr(HELD_OUT_CONDITION)
        )
        return dict(
            collect_sorted_rows(scored_df.select("source", "probability").distinct())
        )

    probabilities = predict_by_source("NULL")
    assert probabilities == pytest.approx(predict_by_source("2.0"))
    assert (
        0
        < probabilities["web"]
        < 0.1
        < probabilities["unseen"]
        < 0.9
        < min(probabilities["app"], probabilities[None])
        < 1
    )


@pytest.mark.parametrize(
    "income, rows, expected", [("NULL", 9, 1.0), ("1", 9, 0.0), ("1", 1, 0.5)]
)
def test_missing_probability_with_single_class_or_empty_training_set(
    spark, income, rows, expected
):
    df = spark.range(rows).selectExpr("id", f"int({income}) AS income")
    scored_df = models.predict_missing_probability(
        df, "income", [col("id")], expr(HELD_OUT_CONDITION)
    )
    assert collect_sorted_rows(scored_df.select("probability")) == [(expected,)] * rows


def test_impute_learns_multiplicative_relationship(frame):
    clean_rows = [
        (n, n % 3, 1000.0 + 37 * n, (1 + n % 3) * (1000.0 + 37 * n) / 100)
        for n in range(600)
    ]
    rows_with_outliers = [
        (n, kind, cover, 1e9 if n % 5 == 0 else price)
        for n, kind, cover, price in clean_rows
    ]
    edge_case_covers = [None, math.nan, math.inf, -5.0, 1e300]
    edge_case_rows = [
        (1001 + 5 * n, 99 if n else None, cover, None)
        for n, cover in enumerate(edge_case_covers)
    ]
    df = frame(
        "id int, kind int, cover double, price double",
        rows_with_outliers + edge_case_rows,
    )
    scored_df = models.impute(
        df, "price", [col("kind")], [col("cover")], expr(HELD_OUT_CONDITION)
    )
    rows = scored_df.orderBy("id").collect()
    assert [row.predicted for row in rows[:600]] == pytest.approx(
        [r[3] for r in clean_rows], rel=0.15
    )
    assert all(
        math.isfinite(row.predicted) and row.filled == row.predicted
        for row in rows[600:]
    )
    assert [row.filled for row in rows[:600]] == [row[3] for row in rows_with_outliers]


@pytest.mark.parametrize("prices", [[None, None], [None, 4.0], [None, 4.0, -2.0]])
def test_impute_with_few_or_no_training_values(frame, prices):
    df = frame("id int, price double", list(enumerate(prices)))
    scored_df = models.impute(df, "price", [lit(1)], [lit(1)], expr(HELD_OUT_CONDITION))
    assert all(-2.001 <= row.predicted <= 4.001 for row in scored_df.collect())


def test_flag_type_mismatches(frame):
    type_by_suffix = {"id": "BIGINT", "amt": "decimal(12,2)", "tags": "array<string>"}
    rows = [
        (n, f"x{n}_{suffix}", None, type_name)
        for n in range(1, 30)
        for suffix, type_name in type_by_suffix.items()
    ]
    rows += [(100, "NEW_ID", "", "varchar(9)"), (100, "untyped", None, None)]
    columns_df = frame(
        "cd_id bigint, column_name string, comment string, type_name string", rows
    )
    scored_df = models.flag_type_mismatches(columns_df, expr("cd_id % 5 = 0"))
    assert scored_df.count() == len(rows) - 1
    assert collect_sorted_rows(scored_df.filter("suspect")) == [
        (100, "NEW_ID", True, "varchar", "bigint", True)
    ]
    all_held_out_df = models.flag_type_mismatches(columns_df, lit(True))
    assert collect_sorted_rows(all_held_out_df.select("predicted_type").distinct()) == [
        (None,)
    ]


def test_predicts_rare_types(spark):
    columns_df = spark.range(6000).selectExpr(
        "id DIV 300 AS cd_id",
        "concat('name', id % 300, '_id') AS column_name",
        "string(NULL) AS comment",
        "concat('type', id % 300) AS type_name",
    )
    assert (
        models.flag_type_mismatches(columns_df, expr("cd_id % 5 = 0"))
        .filter("suspect")
        .isEmpty()
    )


def test_missing_probability_uses_high_cardinality_feature_and_ignores_noise(spark):
    df = spark.range(100_000).selectExpr(
        "id",
        "id DIV 5 AS branch",
        "hash(id) % 10000 AS noise",
        "nullif(hash(branch) & 1, 0) AS x",
    )
    categorical_features = [col("branch"), col("noise"), lit("constant")]
    scored_df = models.predict_missing_probability(
        df, "x", categorical_features, expr(HELD_OUT_CONDITION)
    ).filter("held_out")
    (brier_score,) = scored_df.selectExpr(
        "avg(pow(probability - int(is_missing), 2))"
    ).first()
    assert brier_score < 0.05 * 0.25


def test_clustering_cost_is_near_ground_truth_for_thousands_of_distinct_vectors(spark):
    cluster_expr = "least(id % 2500, 3)"
    column_exprs = [
        f"if({cluster_expr} = {n % 4} OR pmod(hash(id, {n}), 10) = 0, NULL, 1) AS c{n}"
        for n in range(8)
    ]
    df = spark.range(2500 * 400).selectExpr("id % 2500 AS branch", *column_exprs)
    vectors_df = df.groupBy("branch").agg(*[count(f"c{n}") / 400 for n in range(8)])
    largest_cluster = np.array(collect_sorted_rows(vectors_df))[3:, 1:]
    assert len(np.unique(largest_cluster, axis=0)) > 2000
    assignments = clustering.cluster_by_fill(df, "branch", df.columns[1:]).collect()
    assert sum(row.distance**2 for row in assignments) <= 1.25 * largest_cluster.var(
        axis=0
    ).sum() * len(largest_cluster)


def test_recovers_known_clusters(spark):
    column_exprs = [
        f"if(id % 4 = {cluster} OR pmod(hash(id, {cluster}), 10) = 0, NULL, 1) AS c{cluster}"
        for cluster in range(4)
    ]
    df = spark.range(8000).selectExpr("id % 200 AS branch", *column_exprs)
    clustered_df = clustering.cluster_by_fill(df, "branch", df.columns[1:])
    assert [row[:3] for row in collect_sorted_rows(clustered_df)] == [
        (n, 40, n % 4) for n in range(200)
    ]


def test_fewer_distinct_vectors_than_clusters(frame):
    df = frame("branch string, a int", [("b", 1), ("a", None), ("c", 2), (None, 1)])
    assert collect_sorted_rows(clustering.cluster_by_fill(df, "branch", ["a"])) == [
        ("a", 1, 0, 0.0),
        ("b", 1, 1, 0.0),
        ("c", 1, 1, 0.0),
    ]
    assert clustering.cluster_by_fill(df.limit(0), "branch", ["a"]).isEmpty()
