"""Compute staged and enriched trips directly from a data directory, without persisting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.enrichment import enrich_from_lookup
from flagfall.plans.trips import (
    stg_taxi_trips,
    time_of_week_columns,
    deduplicate_trips_up_to,
)
from flagfall.plans.zones import join_zone
from flagfall.sources.fleets import read_trip_records, trip_records
from flagfall.sources.tables import read_table


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zone_lookup")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_records(read_table(spark, data_dir, "trip_revisions"), "revised_at")


def staged_trips(
    spark: SparkSession, data_dir: str, *extra: str, clustered: bool = False
) -> DataFrame:
    return stg_taxi_trips(
        read_trip_records(spark, data_dir, *extra), extra=extra, clustered=clustered
    )


def enriched_trips(
    spark: SparkSession, data_dir: str, *extra: str, clustered: bool = False
) -> DataFrame:
    return enrich_from_lookup(
        staged_trips(spark, data_dir, *extra, clustered=clustered),
        read_zones(spark, data_dir),
    )


def read_enriched_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and pickup zone columns of `enriched_trips`, reading and shuffling only four raw columns."""
    pickups_df = deduplicate_trips_up_to(
        read_trip_records(spark, data_dir), "pickup_location_id"
    )
    return join_zone(
        pickups_df.select("*", *time_of_week_columns()), read_zones(spark, data_dir)
    )
