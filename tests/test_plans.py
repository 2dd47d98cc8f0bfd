"""Check each built-in plan on the exported warehouse against reference SQL or error bounds."""

import bisect
import math

import numpy as np
import pytest

from fieldgauge.plans import (
    discover_plans,
    completeness,
    load_reference_sql,
    models,
    values,
    words,
)
from tests.support import assert_matches_sql, open_duckdb

REFERENCE_SQL = load_reference_sql()


@pytest.fixture(scope="module")
def duck(data_dir):
    with open_duckdb(data_dir) as connection:
        yield lambda statement: connection.execute(statement).fetchall()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        discover_plans()[name](spark, data_dir), REFERENCE_SQL[name], data_dir
    )


def test_sampled_fill_estimate(spark, data_dir, duck):
    expected = {row[0]: row for row in duck(REFERENCE_SQL["column_null_counts"])}
    total_rows = expected["pt"][2]
    rows = completeness.sampled_fill_estimate(spark, data_dir).collect()
    assert {row.column_name for row in rows} == expected.keys() - {"pt", "hf"}
    (sample_size,) = {row.sample_num for row in rows}
    assert abs(sample_size - total_rows / 10) <= 2 * math.sqrt(total_rows) + 1
    for row in rows:
        fill_rate = expected[row.column_name][-1]
        assert abs(row.fill_est - fill_rate) <= (
            0 if fill_rate in (0, 1) else 3 / math.sqrt(sample_size)
        )


def test_approx_column_cardinality(spark, data_dir, duck):
    expected = {}
    for column, data_type, *_ in duck(
        "DESCRIBE SELECT * EXCLUDE (pt, hf) FROM policies"
    ):
        if data_type in ("VARCHAR", "INTEGER", "BIGINT"):
            query = f"SELECT pt[:6], count(DISTINCT {column}) FROM policies GROUP BY ROLLUP (1)"
            for month, count in duck(query):
                expected["month" if month else "table", month or "all", column] = count
    rows = values.approx_column_cardinality(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        count = expected[row[:3]]
        assert abs(row.distinct_est - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_numeric_quantiles(spark, data_dir, duck):
    rows = values.approx_numeric_quantiles(spark, data_dir).collect()
    assert len(rows) == 25
    for column, percentile, value_count, value in rows:
        query = (
            f"SELECT {column}::DOUBLE AS v FROM policies WHERE isfinite(v) ORDER BY v"
        )
        sorted_values = [number for (number,) in duck(query)]
        min_rank = bisect.bisect_left(sorted_values, value) + 1
        max_rank = bisect.bisect_right(sorted_values, value)
        tolerance = len(sorted_values) / 1000 + 1
        assert value_count == len(sorted_values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * percentile / 100
            <= max_rank + tolerance
        )


def test_predict_missing_income(spark, data_dir, duck):
    predictions = models.predict_missing_income(spark, data_dir).toPandas()
    held_out = predictions[predictions.held_out]
    training = predictions[~predictions.held_out]
    brier_score = ((held_out.probability - held_out.is_missing) ** 2).mean()
    baseline_brier_score = (
        (training.is_missing.mean() - held_out.is_missing) ** 2
    ).mean()
    expected_counts = duck(
        "SELECT count(*), count(*) - count(annual_income) FROM policies"
    )
    assert [(len(predictions), predictions.is_missing.sum())] == expected_counts
    assert predictions.probability.between(0, 1).all()
    assert brier_score <= 0.8 * baseline_brier_score


def test_impute_premium(spark, data_dir, duck):
    predictions = (
        models.impute_premium(spark, data_dir).toPandas().astype({"premium": float})
    )
    labeled = predictions.dropna(subset="premium")
    held_out = labeled[labeled.held_out]
    training = labeled[~labeled.held_out]
    baseline_mae = (held_out.premium - training.premium.median()).abs().mean()
    assert [(len(predictions), len(labeled))] == duck(
        "SELECT count(*), count(premium) FROM policies"
    )
    assert np.isfinite(predictions.predicted).all()
    assert (
        predictions.filled == predictions.premium.fillna(predictions.predicted)
    ).all()
    assert (held_out.premium - held_out.predicted).abs().mean() <= baseline_mae / 2


def test_predict_column_type(spark, data_dir, duck):
    predictions = models.predict_column_type(spark, data_dir).toPandas()
    held_out = predictions[predictions.held_out]
    training = predictions[~predictions.held_out]
    baseline_errors = (held_out.declared_type != training.declared_type.mode()[0]).sum()
    assert [(len(predictions),)] == duck("SELECT count(type_name) FROM columns_v2")
    assert set(predictions.predicted_type) <= set(training.declared_type)
    assert (
        predictions.suspect == (predictions.declared_type != predictions.predicted_type)
    ).all()
    assert held_out.suspect.sum() <= baseline_errors / 2


def test_cluster_branch_fill(spark, data_dir, duck):
    branches = duck(
        "SELECT branch_code, count(*), count(COLUMNS(* EXCLUDE (branch_code, pt, hf))) / count(*) "
        "FROM policies WHERE branch_code IS NOT NULL GROUP BY 1 ORDER BY 1"
    )
    rows = sorted(models.cluster_branch_fill(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [branch[:2] for branch in branches]
    vectors = np.array([branch[2:] for branch in branches])
    labels = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]

    def compute_centroid_distances(assignments):
        centroids = np.array(
            [
                vectors[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )
        return np.linalg.norm(vectors[:, None] - centroids[None], axis=2)

    distances = compute_centroid_distances(labels)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    rng = np.random.default_rng(1)
    for _ in range(100):
        reference_labels = rng.integers(4, size=len(rows))
        for _ in range(20):
            reference_labels = compute_centroid_distances(reference_labels).argmin(
                axis=1
            )
        assert (assigned_distances**2).sum() <= 1.25 * (
            compute_centroid_distances(reference_labels).min(axis=1) ** 2
        ).sum()
