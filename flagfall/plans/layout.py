"""Warehouse layout: the location, description and upstream dependencies of each table."""

from __future__ import annotations

from typing import NamedTuple

from flagfall.sources.seed import ZONE_LOOKUP
from flagfall.warehouse.environment import GOLD, SILVER, SNAPSHOTS, Warehouse
from flagfall.warehouse.table import Partitioning, Table

ZONE_HISTORY = "snp_taxi_zones"
STAGING = "stg_taxi_trips"
ENRICHED = "int_taxi_enriched"
BUSINESS_PERFORMANCE = "fct_business_performance"
DEMAND = "fct_demand_analysis"
TRIP_ANALYSIS = "fct_trip_analysis"
OUTLIERS = "fct_outlier_detection"
ANOMALIES = "fct_anomaly_detection"
MONTHLY_PERFORMANCE = "fct_taxi_monthly_performance"


class Model(NamedTuple):
    """A table's description and the upstream tables that must pass their tests before it is built."""

    purpose: str
    reads: tuple[str, ...] = ()


MODELS = {
    ZONE_LOOKUP: Model("The newest edition of the zone list."),
    ZONE_HISTORY: Model(
        "Every version of every location's names, with the period in which it was valid."
    ),
    STAGING: Model("One typed and keyed row per yellow trip."),
    ENRICHED: Model(
        "Staged trips with pickup borough, zone and duration.",
        (STAGING, ZONE_LOOKUP, ZONE_HISTORY),
    ),
    BUSINESS_PERFORMANCE: Model(
        "Trips, revenue, tips and revenue per trip by month and borough.", (ENRICHED,)
    ),
    DEMAND: Model("Trips by hour, weekday, borough and zone.", (ENRICHED,)),
    TRIP_ANALYSIS: Model(
        "Every trip with its net profit and high-value flag.", (ENRICHED,)
    ),
    OUTLIERS: Model("Every trip, flagged if its fare is unusually high.", (ENRICHED,)),
    ANOMALIES: Model(
        "Every trip, flagged if its fare should be looked into.", (ENRICHED,)
    ),
    MONTHLY_PERFORMANCE: Model(
        "Trips, revenue and anomalies by month and borough.", (ENRICHED, ANOMALIES)
    ),
}


def get_trip_table(warehouse: Warehouse, name: str, layer: str = SILVER) -> Table:
    """Return a trip table partitioned by pickup time.

    The trip key determines the pickup time, so a merge touches only the partitions present in its batch.
    """
    return warehouse.table(
        layer, name, Partitioning("pickup_datetime", warehouse.trip_grain)
    )


def get_model_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table for a model in `MODELS` or a user-defined mart."""
    layer = {
        ZONE_LOOKUP: SILVER,
        STAGING: SILVER,
        ENRICHED: SILVER,
        ZONE_HISTORY: SNAPSHOTS,
    }.get(name, GOLD)
    if name in (STAGING, ENRICHED, TRIP_ANALYSIS, OUTLIERS, ANOMALIES):
        return get_trip_table(warehouse, name, layer)
    # Partition business performance by month so that refreshing one month does not rewrite the others.
    return warehouse.table(
        layer,
        name,
        Partitioning("report_month") if name == BUSINESS_PERFORMANCE else None,
    )


def get_staging_table(warehouse: Warehouse) -> Table:
    return get_model_table(warehouse, STAGING)


def get_enriched_table(warehouse: Warehouse) -> Table:
    return get_model_table(warehouse, ENRICHED)


def get_zone_history_table(warehouse: Warehouse) -> Table:
    return get_model_table(warehouse, ZONE_HISTORY)


def get_business_performance_table(warehouse: Warehouse) -> Table:
    return get_model_table(warehouse, BUSINESS_PERFORMANCE)
