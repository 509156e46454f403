"""SCD Type 2 history of the zone lookup, and joins that add borough and zone names to trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.functions.text import or_unknown
from flagfall.operators.history import current_versions, scd2_snapshot, valid_at
from flagfall.warehouse.table import Table

RELEASED_AT = "released_at"
# A change in these columns creates a new version of a location; a change in service_zone alone does not.
TRACKED_COLUMNS = ("borough", "zone")


def to_zone_snapshot(zones: DataFrame, as_of: datetime) -> DataFrame:
    """Convert a zone lookup to a snapshot with ``as_of`` as its release timestamp."""
    return zones.withColumn(RELEASED_AT, timestamp_ntz_literal(as_of))


def build_zone_history(
    snapshots: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build each location's SCD Type 2 history from ``snapshots``, extending ``history`` if given."""
    return scd2_snapshot(history, snapshots, "locationid", TRACKED_COLUMNS, RELEASED_AT)


def snapshot_zones(table: Table, zones: DataFrame, as_of: datetime) -> Table:
    """Merge one snapshot of the zone lookup into the history table, creating it on the first run."""
    return merge_zone_snapshots(table, to_zone_snapshot(zones, as_of))


def merge_zone_snapshots(table: Table, snapshots: DataFrame) -> Table:
    """Merge any number of zone snapshots into the history table. Reapplying a snapshot changes nothing."""
    if not table.settle().exists():
        return table.replace(build_zone_history(snapshots))
    return table.rewrite(build_zone_history(snapshots, table.read()))


def join_zone(df: DataFrame, zones: DataFrame, prefix: str = "pickup") -> DataFrame:
    """Add ``{prefix}_borough`` and ``{prefix}_zone`` from a lookup with one row per location.

    The left join preserves every row; unmatched locations and missing names become 'Unknown'.
    """
    lookup = zones.select("locationid", *TRACKED_COLUMNS)
    joined = df.join(
        lookup, F.col(f"{prefix}_location_id") == F.col("locationid"), "left"
    )
    return joined.select(
        *df.columns,
        *[
            or_unknown(F.col(name)).alias(f"{prefix}_{name}")
            for name in TRACKED_COLUMNS
        ],
    )


def join_pickup_zone(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add the current borough and zone of each trip's pickup location, regardless of pickup time."""
    return join_zone(trips, current_versions(history))


def join_zone_as_of_pickup(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add the pickup borough and zone with a point-in-time join; ``matched`` flags trips with a valid zone version.

    This is an equi-join on the location id, so each trip is compared only with its location's few versions.
    """
    versions = history.select("locationid", *TRACKED_COLUMNS, "valid_from", "valid_to")
    join_condition = (F.col("pickup_location_id") == F.col("locationid")) & valid_at(
        F.col("pickup_datetime")
    )
    return trips.join(versions, join_condition, "left").select(
        *trips.columns,
        *[or_unknown(F.col(name)).alias(f"pickup_{name}") for name in TRACKED_COLUMNS],
        F.col("locationid").isNotNull().alias("matched"),
    )
