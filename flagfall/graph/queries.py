"""Entry points that run the graph jobs on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.graph import near_duplicates, zones
from flagfall.plans.inputs import read_zones
from flagfall.sources.fleets import read_trip_records


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of trips that a meter resent seconds apart, which deduplication by trip key misses."""
    return near_duplicates.near_duplicate_trips(read_trip_records(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by PageRank over the observed trip flows."""
    return zones.flow_rank(read_trip_records(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical travel time between locations, including pairs with no direct trips."""
    return zones.travel_times(read_trip_records(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas whose trip-flow modularity is at least that of the boroughs."""
    return zones.service_areas(
        read_trip_records(spark, data_dir), read_zones(spark, data_dir)
    )
