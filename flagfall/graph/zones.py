"""Analytics on the zone graph, whose nodes are locations and whose edges are the trips between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import SECOND, whole_units_between
from flagfall.functions.text import or_unknown
from flagfall.graph.communities import refine_communities
from flagfall.graph.pagerank import pagerank
from flagfall.graph.paths import shortest_paths
from flagfall.operators.quantiles import exact_percentiles
from flagfall.plans.trips import ROUTE_COLUMNS, deduplicate_trips_up_to
from flagfall.session import checkpoint


def _trips_to_edges(records: DataFrame) -> DataFrame:
    trips = deduplicate_trips_up_to(records, "dropoff_location_id").dropna(
        subset=list(ROUTE_COLUMNS)
    )
    return trips.withColumnsRenamed(
        dict(zip(ROUTE_COLUMNS, ("source", "target"), strict=True))
    )


def _count_route_flows(records: DataFrame) -> DataFrame:
    return (
        _trips_to_edges(records)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def flow_rank(records: DataFrame) -> DataFrame:
    """Return each location's outbound and inbound trip counts and its trip-weighted PageRank."""
    return pagerank(_count_route_flows(records)).toDF(
        "location_id", "out_trips", "in_trips", "flow_rank"
    )


def travel_times(records: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Compute all-pairs shortest travel times, weighting each edge by its median trip duration.

    Trips shorter than ``min_seconds`` are excluded as meter faults.
    """
    duration_seconds = whole_units_between(
        F.col("pickup_datetime"), F.col("dropoff_datetime"), SECOND
    )
    with_duration = _trips_to_edges(records).withColumn("seconds", duration_seconds)
    valid_trips = with_duration.filter(
        (F.col("source") != F.col("target")) & (F.col("seconds") >= min_seconds)
    )
    edges = checkpoint(
        exact_percentiles(
            valid_trips, ["source", "target"], "seconds", {"length": 50}
        ).drop("value_count")
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("length", "direct"), ["source", "target"], "left")
        .toDF(
            "from_location_id",
            "to_location_id",
            "fastest_seconds",
            "legs",
            "direct_seconds",
        )
    )


def service_areas(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Group locations into communities by trip flow, each identified by its minimum location ID.

    Communities are initialised from the boroughs, so their modularity is at least that of the boroughs.
    """
    source, target = F.col("source"), F.col("target")
    directions = [
        F.struct(a.alias("node"), b.alias("neighbour"))
        for a, b in ((source, target), (target, source))
    ]
    edges = checkpoint(
        _count_route_flows(records)
        .filter(source != target)
        .select(F.inline(F.array(*directions)), "weight")
    )
    boroughs = checkpoint(
        edges.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .join(zones, F.col("node") == F.col("locationid"), "left")
        .select("node", "degree", or_unknown(F.col("borough")).alias("community"))
    )
    communities = refine_communities(edges, boroughs)
    return (
        communities.join(
            communities.groupBy("community").agg(F.min("node").alias("community_id")),
            "community",
        )
        .join(boroughs.select("node", F.col("community").alias("borough")), "node")
        .select(
            F.col("node").alias("location_id"),
            F.col("degree").alias("trip_ends"),
            "borough",
            "community_id",
        )
    )
