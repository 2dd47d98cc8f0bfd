"""Models for missingness prediction, imputation and catalog type mismatch detection.

All models follow the same approach. A single scan aggregates the training rows into weighted groups
with identical features. Encodings for categorical levels stay in a DataFrame regardless of
cardinality, and rows are scored by joining to it. Rows where ``held_out`` is true are scored but
excluded from aggregation and training, so they can be used for evaluation without data leakage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullif,
    right,
    sinh,
    struct,
    substring_index,
    trim,
    when,
)

from fieldgauge.functions.measures import finite
from fieldgauge.functions.names import top_level_column
from fieldgauge.functions.text import lower_case
from fieldgauge.workspace import ScratchSpace, materialize

# Smoothing strength: each level's effect is shrunk by this many pseudo-observations of zero effect.
PRIOR_ROWS = 3

# Clipping bound that keeps predicted probabilities away from exactly 0 or 1.
MIN_PROBABILITY = 0.001


def bucketize(value: Column, width: float) -> Column:
    """Return the index of the fixed-width bucket that contains a numeric value."""
    return floor(value / width)


def predict_missing_probability(
    df: DataFrame, column: str, categorical_features: Sequence[Column], held_out: Column
) -> DataFrame:
    """Add held_out, is_missing and the predicted ``probability`` that ``column`` is null.

    The model sums one effect per categorical feature, shrinking rare levels towards the mean.
    Probabilities that vary widely from the overall null rate indicate systematic missingness.
    """
    is_missing = top_level_column(column).isNull()
    df = df.withColumns({"held_out": held_out, "is_missing": is_missing})
    train_df = _aggregate_by_levels(
        df.filter("NOT held_out"),
        categorical_features,
        [is_missing.cast("int").alias("label")],
    )
    with ScratchSpace(df.sparkSession, "effects") as scratch:
        train_df = scratch.store(train_df)
        total, null_count = train_df.selectExpr(
            "sum(count)", "sum(count * label)"
        ).first()
        if not total or null_count in (0, total):
            return df.withColumn(
                "probability", lit(null_count / total if total else 0.5)
            )
        scored_df = _fit_and_predict(
            train_df, df, categorical_features, {}, "probability"
        )
    clipped = _clip(col("probability"), MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return scored_df.withColumn("probability", clipped)


def impute(
    df: DataFrame,
    column: str,
    categorical_features: Sequence[Column],
    amounts: Sequence[Column],
    held_out: Column,
) -> DataFrame:
    """Impute a numeric column, adding held_out, a finite ``predicted`` value and ``filled``.

    Values such as prices are multiplicative, so the model is linear on a log scale (asinh, which
    also handles zero and negatives), with one factor per level of ``categorical_features`` and one
    exponent for each of ``amounts``. Predictions are clipped to the range seen in training.
    """
    target = asinh(finite(top_level_column(column)))
    numeric_features = {}
    for index, amount in enumerate(map(finite, amounts)):
        # Missing, zero or negative amounts are usually placeholders and must not bias the exponent.
        numeric_features[f"amount_{index}"] = when(amount > 0, asinh(amount)).otherwise(
            0.0
        )
        numeric_features[f"known_{index}"] = when(amount > 0, 1.0).otherwise(0.0)
    df = df.withColumn("held_out", held_out)
    train_df = _aggregate_by_levels(
        df.filter(~col("held_out") & target.isNotNull()),
        categorical_features,
        [
            bucketize(value, 1).alias(f"{name}_band")
            for name, value in numeric_features.items()
        ],
        F.min(target).alias("low"),
        F.max(target).alias("high"),
        avg(target).alias("label"),
        *[avg(value).alias(name) for name, value in numeric_features.items()],
    )
    with ScratchSpace(df.sparkSession, "effects") as scratch:
        train_df = scratch.store(train_df)
        target_min, target_max = train_df.agg(F.min("low"), F.max("high")).first()
        if target_min == target_max:
            scored_df = df.withColumn("predicted", sinh(lit(target_min or 0.0)))
        else:
            scored_df = _fit_and_predict(
                train_df, df, categorical_features, numeric_features, "predicted"
            )
            scored_df = scored_df.withColumn(
                "predicted", sinh(_clip(col("predicted"), target_min, target_max))
            )
    return scored_df.withColumn(
        "filled", coalesce(top_level_column(column).cast("double"), "predicted")
    )


def flag_type_mismatches(columns_df: DataFrame, held_out: Column) -> DataFrame:
    """Predict each catalog column's type from its name and comment, and flag mismatches.

    Returns cd_id, column_name, held_out, declared_type (lowercase, without type parameters),
    predicted_type and suspect. The features capture naming conventions: the full name, the full
    comment and their suffixes. Training rows that share a feature value vote on the type, and the
    feature with the highest smoothed vote share determines the prediction. Columns with only unseen
    feature values fall back to the most common type.
    """
    name = lower_case("column_name")
    comment = nullif(trim(lower_case("comment")), lit(""))
    declared_type = substring_index(
        substring_index(lower_case("type_name"), "(", 1), "<", 1
    )
    df = columns_df.filter(col("type_name").isNotNull()).withColumns(
        {
            "held_out": held_out,
            "declared_type": declared_type,
            "name": name,
            "comment": comment,
        }
    )
    features = [
        col("name"),
        substring_index("name", "_", -1),
        right("name", lit(3)),
        col("comment"),
        right("comment", lit(2)),
    ]
    levels = array(*_levels(features), lit("any"))
    train_df = df.filter("NOT held_out").select(
        "declared_type", explode(levels).alias("level")
    )
    top_type = F.max(struct("count", "declared_type"))
    vote = struct(
        (top_type["count"] / (F.sum("count") + 1)).alias("share"),
        top_type.declared_type,
    )
    counts_by_level = (
        train_df.groupBy("level", "declared_type").count().groupBy("level")
    )
    votes_df = counts_by_level.agg(
        vote.cast("struct<share:double, type:string>").alias("vote")
    )
    votes_df = materialize(votes_df, "votes")
    df, vote_columns = _join_level_encodings(df, _levels(features), votes_df)
    fallback_vote = votes_df.filter("level = 'any'").select("vote").scalar()
    predicted_type = coalesce(greatest(*vote_columns), fallback_vote).type.alias(
        "predicted_type"
    )
    return df.select(
        "cd_id", "column_name", "held_out", "declared_type", predicted_type
    ).withColumn("suspect", ~col("declared_type").eqNullSafe(col("predicted_type")))


def _levels(categorical_features: Sequence[Column]) -> list[Column]:
    """Build an ``index=value`` level key for each categorical feature; null is its own level."""
    indexed_features = enumerate(categorical_features)
    return [
        concat_ws("=", lit(str(index)), value.cast("string"))
        for index, value in indexed_features
    ]


def _aggregate_by_levels(
    df: DataFrame,
    categorical_features: Sequence[Column],
    keys: Sequence[Column],
    *aggregates: Column,
) -> DataFrame:
    """Group by categorical features and ``keys``, adding ``levels``, ``count`` and the aggregates."""
    names = [f"category_{index}" for index in range(len(categorical_features))]
    grouped = df.groupBy(
        *[value.alias(name) for value, name in zip(categorical_features, names)], *keys
    )
    aggregated_df = grouped.agg(count("*").alias("count"), *aggregates)
    return aggregated_df.withColumn("levels", array(_levels([*map(col, names)]))).drop(
        *names
    )


def _join_level_encodings(
    df: DataFrame, levels: Sequence[Column], encodings_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Left join a (level, value) lookup on each level; return the result and the new column names."""
    encoding_columns = [f"_learnt_{index}" for index in range(len(levels))]
    for level, name in zip(levels, encoding_columns):
        df = df.join(encodings_df.toDF("_level", name), level == col("_level"), "left")
        df = df.drop("_level")
    return df, encoding_columns


def _fit_and_predict(
    train_df: DataFrame,
    df: DataFrame,
    categorical_features: Sequence[Column],
    numeric_features: Mapping[str, Column],
    output_column: str,
) -> DataFrame:
    """Fit a linear model of ``label`` on aggregated training data and add its predictions to ``df``.

    Each categorical feature is target-encoded as its level's mean residual after fitting the numeric
    features. A second regression then fits the numeric and encoded features together. Training uses
    leave-one-out encoding so that high-cardinality features cannot overfit by memorising rows.
    """
    base_terms = ["1", *numeric_features]
    base_prediction = _weighted_sum(
        _fit_least_squares(train_df, base_terms), map(expr, base_terms)
    )
    train_df = train_df.withColumn("rest", col("label") - base_prediction)
    by_level = train_df.withColumn("level", explode("levels")).groupBy("level")
    level_stats_df = by_level.agg(
        expr("struct(sum(count * rest) AS rest, sum(count) AS n) AS sums")
    )
    level_stats_df = materialize(level_stats_df, "effects")

    train_df, stats_columns = _join_level_encodings(
        train_df,
        [col("levels")[i] for i in range(len(categorical_features))],
        level_stats_df,
    )
    leave_one_out_terms = [
        f"({name}.rest - rest) / ({name}.n - 1 + {PRIOR_ROWS})"
        for name in stats_columns
    ]
    weights = _fit_least_squares(train_df, [*base_terms, *leave_one_out_terms])

    df, stats_columns = _join_level_encodings(
        df, _levels(categorical_features), level_stats_df
    )
    effects = [
        expr(f"coalesce({name}.rest / ({name}.n + {PRIOR_ROWS}), 0)")
        for name in stats_columns
    ]
    prediction = _weighted_sum(weights, [lit(1), *numeric_features.values(), *effects])
    return df.withColumn(output_column, prediction).drop(*stats_columns)


def _fit_least_squares(train_df: DataFrame, terms: Sequence[str]) -> list[float]:
    """Regress ``label`` on SQL terms, with a small ridge penalty on all but the first (the intercept)."""
    sum_exprs = [
        f"sum(double(count) * ({a}) * ({b}))" for a in terms for b in (*terms, "label")
    ]
    *cross_products, mean_square = train_df.selectExpr(
        *sum_exprs, "sum(count * label * label) / sum(count)"
    ).first()
    normal_equations = np.reshape(cross_products, (len(terms), -1))
    variance = mean_square - (normal_equations[0, -1] / normal_equations[0, 0]) ** 2
    ridge = np.diag([0] + [variance] * (len(terms) - 1))
    return np.linalg.lstsq(
        normal_equations[:, :-1] + ridge, normal_equations[:, -1], rcond=None
    )[0].tolist()


def _weighted_sum(weights: Sequence[float], terms: Sequence[Column]) -> Column:
    return sum((term * weight for term, weight in zip(terms, weights)), lit(0.0))


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
