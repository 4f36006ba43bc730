"""Weighted k-means with explicit initial centroids, which Spark's k-means does not support."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Cluster(NamedTuple):
    """A centroid and the total weight of the points assigned to it in the last iteration."""

    lat: float
    lng: float
    weight: int = 0


def weighted_kmeans(
    points: DataFrame, initial_clusters: Sequence[Cluster], max_iterations: int
) -> list[Cluster]:
    """Run Lloyd's algorithm on `lat`, `lng` and `weight`, using Euclidean distance in degrees.

    Ties go to the lowest-index centroid, and an empty cluster keeps its centroid. Each iteration
    scans `points` once and collects one row per centroid.
    """
    clusters = list(initial_clusters)
    for _ in range(max_iterations if clusters else 0):
        updated = _update_centroids(points, clusters)
        if updated == clusters:
            break
        clusters = updated
    return clusters


def _update_centroids(points: DataFrame, clusters: Sequence[Cluster]) -> list[Cluster]:
    lat = F.col("lat")
    lng = F.col("lng")
    weight = F.col("weight")
    squared_distances = F.array(
        *[F.pow(lat - c.lat, 2) + F.pow(lng - c.lng, 2) for c in clusters]
    )
    total_weight = F.sum(weight)
    centroids = (
        points.withColumn("gaps", squared_distances)
        .groupBy(F.array_position("gaps", F.array_min("gaps")) - 1)
        .agg(
            F.sum(lat * weight) / total_weight,
            F.sum(lng * weight) / total_weight,
            total_weight,
        )
    )
    updated = {index: Cluster(*centroid) for index, *centroid in centroids.collect()}
    return [
        updated.get(index, cluster._replace(weight=0))
        for index, cluster in enumerate(clusters)
    ]
