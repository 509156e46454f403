"""Trip keys, deduplication rules and the staging schema.

Trip records are raw rows renamed to the warehouse's column names; see `flagfall.sources.fleets`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import day_of_week, pickup_hour
from flagfall.functions.money import format_currency
from flagfall.functions.text import surrogate_key
from flagfall.operators.dedup import dedup_latest, keep_first, keep_first_by_range

# No fleet provides a trip id, so the meter vendor and pickup time form the natural key.
TRIP_KEY = ("vendor_id", "pickup_datetime")
# Deduplication keeps each trip's first record in ascending order of these columns, nulls last.
TIE_BREAK_COLUMNS = (
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "tip_amount",
)
# This key distinguishes trips that share a vendor and pickup time.
WIDE_TRIP_KEY = (
    *TRIP_KEY,
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")


def order_key_columns(key: Sequence[str] = TRIP_KEY) -> list[str]:
    """Put the pickup time first in the key to speed up sorting, since it decides nearly every comparison."""
    return sorted(key, key=lambda name: name != "pickup_datetime")


def trip_id(key: Sequence[str] = TRIP_KEY) -> Column:
    return surrogate_key(*map(F.col, key)).alias("trip_id")


def fare_usd() -> Column:
    return format_currency(F.col("fare_amount")).alias("fare_usd")


def time_of_week_columns() -> list[Column]:
    pickup = F.col("pickup_datetime")
    return [
        pickup_hour(pickup).alias("pickup_hour"),
        day_of_week(pickup).alias("day_of_week"),
    ]


def filter_dated_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pickup_datetime").isNotNull())


def distinct_trips(
    records: DataFrame,
    key: Sequence[str] = TRIP_KEY,
    then_by: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Deduplicate to one record per trip. ``then_by`` breaks any ties left by `TIE_BREAK_COLUMNS`.

    Records are grouped by the key columns, not by their hash, which is twice as wide and would
    also have to be computed for the dropped duplicates. With ``clustered``, the same shuffle
    range-partitions the rows by pickup time to match the layout of the trip tables.
    """
    deduplicate = keep_first_by_range if clustered else keep_first
    return deduplicate(
        records,
        order_key_columns(key),
        [name for name in (*TIE_BREAK_COLUMNS, *then_by) if name not in key],
    )


def deduplicate_trips_up_to(records: DataFrame, column: str) -> DataFrame:
    """Deduplicate like `distinct_trips`, keeping tie-break columns up to ``column``; later ones cannot affect these."""
    order_by = TIE_BREAK_COLUMNS[: TIE_BREAK_COLUMNS.index(column) + 1]
    return keep_first(
        records.select(*TRIP_KEY, *order_by), order_key_columns(), order_by
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return one record per revised trip, taken from its latest batch by ``revised_at``."""
    return dedup_latest(revisions, order_key_columns(), "revised_at", TIE_BREAK_COLUMNS)


def staging_columns(
    trips: DataFrame, key: Sequence[str] = TRIP_KEY, extra: Sequence[str] = ()
) -> DataFrame:
    """Project deduplicated trips onto the staging schema."""
    passthrough_columns = (
        "tip_amount",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
    )
    return trips.select(
        trip_id(key), fare_usd(), *passthrough_columns, *time_of_week_columns(), *extra
    )


def stg_taxi_trips(
    records: DataFrame,
    key: Sequence[str] = TRIP_KEY,
    extra: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Return one staged row per trip, without filtering out refunds, negative durations or implausible dates.

    ``extra`` columns are passed through, and break any remaining ties. See `distinct_trips` for ``clustered``.
    """
    return staging_columns(distinct_trips(records, key, extra, clustered), key, extra)
