"""K-means for a few standardised features, with results that are independent of partitioning.

A single run of Lloyd's algorithm can converge to a poor local optimum, and each restart on the full data costs many
passes. Restarts therefore run on a grid summary of the points, and only the best result is refined on the full data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Grid cell width near the mean. Cells widen exponentially away from it, so even billions of points with extreme
# outliers span only a few dozen cells per feature.
CELL_WIDTH = 0.25
NUM_RESTARTS = 32
# Refinement stops when at most this fraction of the points is closer to another cluster's centroid than to its own.
CONVERGENCE_TOLERANCE = 0.002


def with_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Add a zero-based cluster ID to each point. No cluster is empty if there are enough distinct points.

    Iterates until convergence, which is guaranteed because each iteration lowers the sum of squared distances.
    """
    cells = _summarise_points(
        df,
        features,
        F.array(*(F.round(F.asinh(feature) / CELL_WIDTH) for feature in features)),
    )
    if not cells:
        return df.withColumn(output_col, F.lit(0))
    weights = np.array([cell.points for cell in cells], float)
    seeds = _initialise_centroids(
        np.array([cell.mean for cell in cells]), weights, min(num_clusters, len(cells))
    )

    previous_label = F.lit(-1)
    label = _nearest_centroid(features, seeds)
    while True:
        clusters = _summarise_points(
            df, features, label, F.count_if(previous_label != label).alias("moved")
        )
        if len(clusters) < num_clusters and (
            centroids := _add_centroid(df, features, label)
        ):
            previous_label = F.lit(-1)
            label = _nearest_centroid(features, centroids)
        elif (
            sum(cluster.moved for cluster in clusters)
            <= CONVERGENCE_TOLERANCE * weights.sum()
        ):
            return df.withColumn(output_col, previous_label)
        else:
            previous_label = label
            label = _nearest_centroid(features, [cluster.mean for cluster in clusters])


def _summarise_points(
    df: DataFrame, features: Sequence[str], key: Column, *extra_aggs: Column
) -> list[Row]:
    """Collect the number of `points` and their `mean` for each key, sorted by key."""
    mean = F.array(*map(F.avg, features)).alias("mean")
    return sorted(
        df.groupBy(key.alias("key"))
        .agg(F.count("*").alias("points"), mean, *extra_aggs)
        .collect()
    )


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the index of the nearest centroid."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            F.pow(F.col(name) - value, 2)
            for name, value in zip(features, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _add_centroid(df: DataFrame, features: Sequence[str], label: Column) -> list | None:
    """Return one point per cluster plus a second from one cluster, or None if no cluster has two distinct points."""
    point = F.array(*features)
    extremes = sorted(df.groupBy(label).agg(F.min(point), F.max(point)).collect())
    extra_centroid = next((high for _, low, high in extremes if low != high), None)
    return (
        None
        if extra_centroid is None
        else [low for _, low, _ in extremes] + [extra_centroid]
    )


def _initialise_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> list[list[float]]:
    """Return the centroids from the best of several weighted k-means++ runs, in ascending order."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, list]:
        centroids = np.empty((0, points.shape[1]))
        seed_weights = weights
        for _ in range(num_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=seed_weights / seed_weights.sum())
                    ],
                ]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=1)
        while True:
            membership = (
                np.eye(num_clusters)[squared_distances(centroids).argmin(axis=1)].T
                * weights
            )
            sizes = membership.sum(axis=1, keepdims=True)
            previous = centroids
            centroids = np.where(
                sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
            )
            if np.allclose(previous, centroids):
                break
        return weights @ squared_distances(centroids).min(axis=1), sorted(
            centroids.tolist()
        )

    return min(run_kmeans() for _ in range(NUM_RESTARTS))[1]
