"""Silver tables for reporting: trips enriched with pickup zone names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import duration_minutes
from flagfall.functions.text import row_hash
from flagfall.operators.history import current_versions
from flagfall.operators.inspection import count_row_occurrences
from flagfall.plans.zones import TRACKED_COLUMNS, join_pickup_zone, join_zone
from flagfall.sources.fleets import conform_fleets
from flagfall.sources.tables import FILE_COLUMNS
from flagfall.warehouse.table import Table
from flagfall.warehouse.upsert import upsert_changed_periods


def trip_duration_minutes() -> Column:
    return duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias(
        "duration_minutes"
    )


def int_taxi_enriched(staged_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Enrich staged trips with their duration and current pickup borough and zone names."""
    return join_pickup_zone(staged_df, history_df).select("*", trip_duration_minutes())


def enrich_from_lookup(staged_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Enrich trips like `int_taxi_enriched`, but from a zone lookup, for reports that keep no zone history."""
    return join_zone(staged_df, zones_df).select("*", trip_duration_minutes())


def update_enriched(
    table: Table, staging: Table, history_df: DataFrame, full_refresh: bool = False
) -> None:
    """Upsert trips from the staging partitions that have changed since the table was last updated.

    If the current zone names have changed, all partitions are compared so that a zone rename is applied
    to historical trips. If neither input has changed, no trips are read.
    """
    zones_hash = (
        current_versions(history_df)
        .agg(F.bit_xor(row_hash("locationid", *TRACKED_COLUMNS)))
        .first()[0]
    )
    state = {"staging": staging.stamps(), "zones": str(zones_hash)}
    if full_refresh or not table.settle().exists():
        table.replace(
            int_taxi_enriched(staging.read(), history_df), clustered=True, notes=state
        )
        return
    last_state = table.notes()
    if periods := staging.changed_since(
        last_state["staging"] if last_state.get("zones") == state["zones"] else {}
    ):
        upsert_changed_periods(
            table,
            int_taxi_enriched(staging.read(periods), history_df),
            ["trip_id"],
            "ignore",
            periods,
        )
        table.note(**state)


def all_fleet_trips(fleets: Mapping[str, DataFrame], zones_df: DataFrame) -> DataFrame:
    """Return the distinct trips of all fleets in a common schema, each with its source row count."""
    distinct_df = count_row_occurrences(
        conform_fleets(fleets).drop(*FILE_COLUMNS), "source_rows"
    )
    return join_zone(distinct_df, zones_df).select(
        *distinct_df.columns[:-1], "pickup_borough", "source_rows"
    )
