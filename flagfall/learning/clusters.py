"""K-means clustering of pickup locations by hourly demand profile (e.g. office, residential, nightlife).

Spark ML's k-means is sensitive to partitioning and can produce empty clusters. This implementation
uses deterministic seeding and exact sums, so the same trips always produce the same clusters.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.session import checkpoint

Centroids = list[list[float]]

_HOURS = range(24)


def cluster_by_demand(trips: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each location's trip count, peak hour, cluster and the distance from its profile to the centroid.

    Iterates until the centroids stop changing. Each iteration lowers the total squared distance, so
    only rounding error can prevent convergence.
    """
    profiles = checkpoint(_build_hourly_profiles(trips))
    centroids: Centroids = []
    history: list[Centroids] = []
    while not history or centroids != history[-1]:
        seeded_centroids = _seed_centroids(profiles, centroids, clusters)
        if seeded_centroids in history:
            raise ArithmeticError(
                "the clusters do not converge, because rounding moves a location back and forth"
            )
        history.append(seeded_centroids)
        centroids = _member_means(profiles, seeded_centroids)
    return _assign_clusters(profiles, centroids).select(
        "pickup_location_id",
        "trip_count",
        "peak_hour",
        "cluster",
        F.sqrt("squared_distance").alias("centre_distance"),
    )


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    dense_counts = F.transform(
        F.lit(list(_HOURS)), lambda hour: F.zeroifnull(F.try_element_at("hours", hour))
    )
    location_counts = (
        trips.dropna(subset=["pickup_location_id", "pickup_datetime"])
        .groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pickup_location_id")
        .agg(counts_by_hour.alias("hours"), F.sum("count").alias("trip_count"))
        .withColumn("counts", dense_counts)
    )
    return location_counts.select(
        "pickup_location_id",
        "trip_count",
        _index_of(F.array_max("counts"), "counts").alias("peak_hour"),
        F.transform("counts", lambda count: count / F.col("trip_count")).alias(
            "profile"
        ),
    )


def _index_of(value: Column, array_column: str) -> Column:
    return (F.array_position(array_column, value) - 1).cast("int")


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's index and squared distance. Both are null if there are no centroids."""
    squared_diffs_sql = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    distances_sql = f"transform(centres, centre -> aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    min_distance = F.array_min("distances")
    return (
        profiles.withColumn(
            "centres", F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
        )
        .withColumn("distances", F.expr(distances_sql))
        .withColumns(
            {
                "cluster": _index_of(min_distance, "distances"),
                "squared_distance": min_distance,
            }
        )
    )


def _seed_centroids(
    profiles: DataFrame, centroids: Centroids, clusters: int
) -> Centroids:
    """Seed missing centroids farthest-first, weighting by trip count to avoid noisy, low-volume locations."""
    while len(centroids) < clusters:
        weighted_distance = F.coalesce("squared_distance", F.lit(1.0)) * F.col(
            "trip_count"
        )
        is_distinct = F.coalesce(F.col("squared_distance") > 1e-24, F.lit(True))
        candidates = _assign_clusters(profiles, centroids).filter(is_distinct)
        seed = (
            candidates.orderBy(weighted_distance.desc(), "pickup_location_id")
            .select("profile")
            .first()
        )
        if seed is None:
            break
        centroids = [*centroids, seed.profile]
    return centroids


def _member_means(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Return the mean profile of each non-empty cluster."""
    shares = _assign_clusters(profiles, centroids).select(
        "cluster", F.posexplode("profile").alias("hour", "share")
    )
    mean = F.sum(F.col("share").cast("decimal(19,18)")).cast("double") / F.count("*")
    means = {
        (cluster, hour): value
        for cluster, hour, value in shares.groupBy("cluster", "hour")
        .agg(mean)
        .collect()
    }
    return [
        [means[cluster, hour] for hour in _HOURS]
        for cluster in range(len(centroids))
        if (cluster, 0) in means
    ]
