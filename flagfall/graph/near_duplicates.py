"""Detect near-duplicate trips, which a meter resent seconds apart and which therefore have different keys.

Two trips with the same vendor and route match if both their pickup and drop-off times are within
tolerance. To avoid pairwise comparison, trips are bucketed into a grid of pickup time by drop-off time,
with cells sized to the two tolerances. All trips in a cell match, and any other match is in an adjacent cell.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import epoch_micros, floor_div, to_micros
from flagfall.graph.components import connected_components
from flagfall.plans.trips import (
    ROUTE_COLUMNS,
    TRIP_KEY,
    trip_id,
    deduplicate_trips_up_to,
)
from flagfall.session import checkpoint, materialize

_BLOCKING_KEY = ("vendor_id", *ROUTE_COLUMNS)
_TOLERANCES_PER_BUCKET = 100


def near_duplicate_trips(
    records: DataFrame,
    pickup_tolerance: timedelta = timedelta(seconds=10),
    dropoff_tolerance: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Return each trip that has a near-duplicate, with the size and earliest trip of its connected component."""
    cell_width = to_micros(pickup_tolerance)
    cell_height = to_micros(dropoff_tolerance)
    pickup = F.col("pickup_datetime")
    x = F.col("x")
    y = F.col("y")
    trips = deduplicate_trips_up_to(records, "dropoff_location_id").dropna()
    with_coordinates = trips.withColumns(
        {"x": epoch_micros(pickup), "y": epoch_micros(F.col("dropoff_datetime"))}
    )
    points = checkpoint(
        _drop_isolated_trips(with_coordinates, cell_width).select(
            *_BLOCKING_KEY,
            "pickup_datetime",
            floor_div(x, cell_width).alias("column"),
            floor_div(y, cell_height).alias("row"),
            F.pmod(x, F.lit(cell_width)).alias("across"),
            F.pmod(y, F.lit(cell_height)).alias("up"),
        )
    )

    members = materialize(
        points.withColumn("node", _cell_key(F.col("column"), F.col("row")))
        .join(connected_components(_find_linked_cells(points)), "node", "left")
        .select(*TRIP_KEY, F.coalesce("component", "node").alias("group"))
    )
    groups = members.groupBy("group").agg(
        F.min(pickup).alias("first_pickup"), F.count("*").alias("group_size")
    )
    return members.join(
        materialize(groups.filter(F.col("group_size") > 1)), "group"
    ).select(
        trip_id(),
        trip_id(("vendor_id", "first_pickup")).alias("original_trip_id"),
        "group_size",
        (pickup == F.col("first_pickup")).alias("is_original"),
    )


def _drop_isolated_trips(trips: DataFrame, tolerance_micros: int) -> DataFrame:
    """Drop trips with no other pickup within tolerance for the same blocking key. This prunes most trips.

    The window is partitioned by time bucket, so trips near a bucket boundary are always kept in case
    they match across it.
    """
    x = F.col("x")
    bucket_width = tolerance_micros * _TOLERANCES_PER_BUCKET
    pickup_window = Window.partitionBy(
        floor_div(x, bucket_width), *_BLOCKING_KEY
    ).orderBy(x)
    nearest_gap = F.least(
        x - F.lag(x).over(pickup_window), F.lead(x).over(pickup_window) - x
    )
    is_near_boundary = floor_div(x - tolerance_micros, bucket_width) != floor_div(
        x + tolerance_micros, bucket_width
    )
    return trips.withColumn("nearest", nearest_gap).filter(
        (F.col("nearest") <= tolerance_micros) | is_near_boundary
    )


def _find_linked_cells(points: DataFrame) -> DataFrame:
    """Return edges between adjacent cells that contain a matching pair of trips.

    Along each axis, a trip matches one in the next cell if that trip's offset within its cell is no
    greater than its own. Each 2x2 block of cells is scanned in order of pickup offset, tracking the
    running min and max drop-off offsets of the right-hand cells. A vendor has at most one trip per
    pickup time, which bounds the size of each window partition.
    """
    corners = [
        F.struct(F.lit(right).alias("right"), F.lit(top).alias("top"))
        for right in (0, 1)
        for top in (0, 1)
    ]
    column = F.col("column")
    row = F.col("row")
    y_offset = F.col("up")
    block_origin = {"column": column - F.col("right"), "row": row - F.col("top")}
    blocks = points.select("*", F.inline(F.array(*corners))).withColumns(block_origin)

    running_window = Window.partitionBy(column, row, *_BLOCKING_KEY).orderBy("across")
    block_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_y_offset(right: int, top: int) -> Column:
        return F.when((F.col("right") == right) & (F.col("top") == top), y_offset)

    match_conditions = {
        ((0, 0), (1, 0)): get_y_offset(0, 0).isNotNull()
        & (F.count(get_y_offset(1, 0)).over(running_window) > 0),
        ((0, 0), (0, 1)): get_y_offset(0, 0)
        >= F.min(get_y_offset(0, 1)).over(block_window),
        ((0, 0), (1, 1)): get_y_offset(0, 0)
        >= F.min(get_y_offset(1, 1)).over(running_window),
        ((0, 1), (1, 0)): get_y_offset(0, 1)
        <= F.max(get_y_offset(1, 0)).over(running_window),
    }
    links = F.array(
        *[
            F.when(is_match, F.lit([*source, *target]))
            for (source, target), is_match in match_conditions.items()
        ]
    )
    link = F.col("link")
    return (
        blocks.withColumn("links", links)
        .select(column, row, *_BLOCKING_KEY, F.explode("links").alias("link"))
        .dropna()
        .distinct()
        .select(
            _cell_key(column + link[0], row + link[1]),
            _cell_key(column + link[2], row + link[3]),
        )
        .toDF("source", "target")
    )


def _cell_key(column: Column, row: Column) -> Column:
    """Build a cell key that sorts by blocking key and then time, so adjacent cells tend to share a partition."""
    return F.concat_ws(" ", *_BLOCKING_KEY, column, row)
