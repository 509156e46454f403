"""Reports that depend on a global time ordering of trips.

Running sums are computed hierarchically to avoid sorting all trips in one task. The first level uses
five-minute buckets, each with at most 300,000 distinct timestamps regardless of trip volume. The second
sums one row per bucket within each day, and the third sums one row per day across days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flagfall.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket,
    whole_units_between,
)
from flagfall.plans.trips import TRIP_KEY
from flagfall.session import materialize

_BUCKET_WIDTH = 5 * MINUTE


def peak_concurrent_trips(enriched: DataFrame) -> DataFrame:
    """Return peak concurrent trips at any pickup per day and borough, and the first time that peak is reached.

    A trip is active over the half-open interval [pickup, drop-off), regardless of its duration.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    events = [
        F.struct(event_time.alias("time"), F.lit(delta).alias("step"))
        for event_time, delta in ((pickup, 1), (dropoff, -1))
    ]
    concurrency_deltas = (
        enriched.filter(dropoff > pickup)
        .select("pickup_borough", F.inline(F.array(*events)))
        .groupBy("time", "pickup_borough")
        .agg(
            F.sum("step").alias("change"),
            F.when(F.max("step") > 0, F.sum("step")).alias("rise"),
        )
    )
    daily_spans = _merge_spans_by_bucket(
        _merge_spans_by_bucket(concurrency_deltas, _BUCKET_WIDTH), DAY
    )
    active_at_midnight = _exclusive_running_sum(
        "change", Window.partitionBy("pickup_borough").orderBy("time")
    )
    return daily_spans.select(
        F.to_date("time").alias("pickup_date"),
        "pickup_borough",
        (active_at_midnight + F.col("rise")).alias("peak_trips"),
        F.col("time").alias("peak_time"),
    ).filter(F.col("peak_trips").isNotNull())


def _merge_spans_by_bucket(spans: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Merge time spans into one row per borough and time bucket.

    ``change`` is a span's net change in active trips. ``rise`` is the maximum increase from its start to any pickup,
    first reached at ``time``. For a span without pickups, ``rise`` is null and ``time`` is any of its timestamps.
    """
    bucket_window = Window.partitionBy("slot", "pickup_borough")
    time = F.col("time")
    peak_increase = F.col("rise")
    return (
        spans.withColumn("slot", time_bucket(time, bucket_width))
        .withColumn(
            "rise",
            _exclusive_running_sum("change", bucket_window.orderBy(time))
            + peak_increase,
        )
        .withColumn(
            "is_top", peak_increase.eqNullSafe(F.max(peak_increase).over(bucket_window))
        )
        .groupBy("slot", "pickup_borough")
        .agg(
            F.sum("change").alias("change"),
            F.max(peak_increase).alias("rise"),
            F.min(F.when(F.col("is_top"), time)).alias("time"),
        )
    )


def vendor_outages(
    records: DataFrame, gap_threshold: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between a vendor's pickups and count other vendors' trips in each.

    That count is the cumulative trip count before the gap's end minus the count up to and including its start.
    """
    # A qualifying gap cannot fit within a bucket, so only each vendor's first and last pickup per bucket are needed.
    vendor_activity = (
        _activity_with_cumulative_counts(
            records.select(*TRIP_KEY).dropna().distinct(),
            min(gap_threshold, _BUCKET_WIDTH),
        )
        .groupBy("vendor_id", time_bucket(F.col("first"), gap_threshold))
        .agg(*_activity_bounds(F.col("first"), F.col("last")))
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("first")
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        vendor_activity.select(
            "vendor_id",
            F.lag("last").over(vendor_window).alias("gap_start"),
            F.col("first").alias("gap_end"),
            (F.col("before") - F.lag("up_to").over(vendor_window)).alias("other_trips"),
        )
        .filter(micros_between(start, end) > to_micros(gap_threshold))
        .select(
            "vendor_id",
            start,
            end,
            whole_units_between(start, end, SECOND).alias("gap_seconds"),
            "other_trips",
        )
    )


def _activity_with_cumulative_counts(
    trips: DataFrame, bucket_width: timedelta
) -> DataFrame:
    """Return the ``first`` and ``last`` pickup per vendor and bucket, with cumulative trip counts across all vendors.

    ``before`` counts trips strictly before ``first``; ``up_to`` counts trips up to and including ``last``.
    """
    pickup = F.col("pickup_datetime")
    bucket_window = Window.partitionBy("slot").orderBy(pickup)
    activity = materialize(
        trips.withColumn("slot", time_bucket(pickup, bucket_width))
        .withColumns(
            {
                "before": F.rank().over(bucket_window) - 1,
                "up_to": F.count("*").over(bucket_window),
            }
        )
        .groupBy("slot", "vendor_id")
        .agg(*_activity_bounds(pickup, pickup), F.count("*").alias("trips"))
    )
    bucket_counts = activity.groupBy("slot").agg(
        F.to_date(F.min("first")).alias("day"), F.sum("trips").alias("trips")
    )
    daily_counts = bucket_counts.groupBy("day").agg(F.sum("trips").alias("trips"))
    daily_offsets = daily_counts.select(
        "day",
        _exclusive_running_sum("trips", Window.orderBy("day")).alias("at_midnight"),
    )
    prior_trip_count = F.col("at_midnight") + _exclusive_running_sum(
        "trips", Window.partitionBy("day").orderBy("slot")
    )
    bucket_offsets = bucket_counts.join(daily_offsets, "day").select(
        "slot", prior_trip_count.alias("earlier")
    )
    return activity.join(bucket_offsets, "slot").withColumns(
        {name: F.col("earlier") + F.col(name) for name in ("before", "up_to")}
    )


def _activity_bounds(first_pickup: Column, last_pickup: Column) -> list[Column]:
    return [
        F.min(first_pickup).alias("first"),
        F.max(last_pickup).alias("last"),
        F.min("before").alias("before"),
        F.max("up_to").alias("up_to"),
    ]


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)
