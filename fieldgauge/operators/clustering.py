"""Cluster groups of rows, such as branches, by their per-column fill rates.

Spark aggregates the table into one fill-rate vector per group and runs k-means on the vectors.
A single run can converge to a poor local optimum, so multiple restarts share the same passes over
the data, each with its own k-means++ initialization. After a few iterations, only the lowest-cost
run continues.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    posexplode,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from fieldgauge.functions.names import constant, for_each_column, top_level_column
from fieldgauge.workspace import materialize

RESTARTS = 40
TRIAL_ITERATIONS = 4
MAX_ITERATIONS = 1_000

# K-means has converged when no centroid moves farther than this.
TOLERANCE = 1e-4


def cluster_by_fill(
    df: DataFrame,
    group: str,
    columns: Sequence[str],
    num_clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return each non-null group with its total_num, cluster_no and distance to the centroid.

    All groups are weighted equally. Fewer than ``num_clusters`` clusters are returned only if there
    are fewer distinct vectors. Clusters are numbered from 0, ordered by their minimum group key.
    """
    group_key = top_level_column(group)
    fill_rates = for_each_column("count({0}) / count(*)", columns).alias("vector")
    groups = df.filter(group_key.isNotNull()).groupBy(group_key.alias("key"))
    groups = materialize(
        groups.agg(count("*").alias("total_num"), fill_rates), "fill_vectors"
    )
    base_columns = [col("key").alias(group), "total_num"]
    centroids = _initialize_centroids(groups, num_clusters, len(columns), seed)
    if not centroids.size:
        return groups.select(
            *base_columns, lit(0).alias("cluster_no"), lit(0.0).alias("distance")
        )

    for iteration in range(1, MAX_ITERATIONS + 1):
        new_centroids, costs, cluster_stats = _update_centroids(groups, centroids)
        if iteration == TRIAL_ITERATIONS:
            new_centroids = new_centroids[[costs.argmin()]]
        elif iteration > TRIAL_ITERATIONS:
            if empty_clusters := set(range(centroids.shape[1])) - {
                row.cluster for row in cluster_stats
            }:
                farthest_df = _assign_clusters(groups, centroids).agg(
                    max_by("vector", "distance")
                )
                new_centroids[0, min(empty_clusters)] = farthest_df.first()[0]
            elif np.linalg.norm(new_centroids - centroids, axis=2).max() <= TOLERANCE:
                break
        centroids = new_centroids
    else:
        raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} steps")

    cluster_order = lit(
        [row.cluster for row in sorted(cluster_stats, key=lambda stats: stats.first)]
    )
    return _assign_clusters(groups, centroids).select(
        *base_columns,
        (array_position(cluster_order, col("cluster")) - 1)
        .cast("int")
        .alias("cluster_no"),
        _euclidean_distance(get(_centroids_literal(new_centroids)[0], "cluster")).alias(
            "distance"
        ),
    )


def _centroids_literal(centroids: np.ndarray) -> Column:
    return constant(centroids.tolist(), "array<array<array<double>>>")


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = zip_with("vector", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _assign_clusters(groups: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each group its nearest ``cluster`` and the ``distance`` to it, for every ``run``."""
    return (
        groups.select(
            "*", posexplode(_centroids_literal(centroids)).alias("run", "centres")
        )
        .withColumn("distances", transform("centres", _euclidean_distance))
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "cluster", (array_position("distances", col("distance")) - 1).cast("int")
        )
    )


def _initialize_centroids(
    groups: DataFrame, num_clusters: int, num_features: int, seed: int
) -> np.ndarray:
    """Choose each run's initial centroids with k-means++.

    Vectors are sampled with probability proportional to their squared distance from the nearest
    existing centroid. Sampling takes the minimum of weighted exponential keys, so one aggregation
    picks the next centroid for all runs.
    """
    centroids = np.empty((RESTARTS, 0, num_features))
    for centroid_idx in range(num_clusters):
        uniform_sample = (
            pmod(xxhash64("key", "run", lit(centroid_idx), lit(seed)), 2**40) + 1
        ) / 2**40
        sampling_key = -log(uniform_sample) / coalesce("distance", lit(1.0)) ** 2
        candidates_df = _assign_clusters(groups, centroids).filter(
            "distance IS DISTINCT FROM 0"
        )
        sampled_rows = sorted(
            candidates_df.groupBy("run").agg(min_by("vector", sampling_key)).collect()
        )
        if not sampled_rows:
            break
        centroids = np.concatenate(
            [centroids, [[vector] for _, vector in sampled_rows]], axis=1
        )
    return centroids


def _update_centroids(
    groups: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[Row]]:
    """Return the updated centroids, each run's cost, and statistics for the non-empty clusters."""
    mean = expr(
        f"array({', '.join(f'avg(vector[{idx}])' for idx in range(centroids.shape[2]))})"
    )
    cost = F.sum(col("distance") ** 2)
    clusters = _assign_clusters(groups, centroids).groupBy("run", "cluster")
    cluster_stats = clusters.agg(
        mean.alias("mean"), cost.alias("cost"), F.min("key").alias("first")
    )
    cluster_stats = cluster_stats.collect()
    new_centroids = centroids.copy()
    costs = np.zeros(len(centroids))
    for row in cluster_stats:
        new_centroids[row.run, row.cluster] = row.mean
        costs[row.run] += row.cost
    return new_centroids, costs, cluster_stats
