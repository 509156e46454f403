"""Fare reports: tip rates, fare percentiles, outliers and refund matching."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_counts
from flagfall.functions.clock import epoch_micros, floor_div, to_micros
from flagfall.functions.money import ANOMALY_FARE, OUTLIER_FARE, is_finite
from flagfall.operators.quantiles import exact_percentiles
from flagfall.plans.trips import (
    ROUTE_COLUMNS,
    TRIP_KEY,
    filter_dated_trips,
    fare_usd,
    trip_id,
    deduplicate_trips_up_to,
)
from flagfall.session import materialize

CARD_PAYMENT = 1

_BUCKETS_PER_MATCH_WINDOW = 6


def tip_rates(enriched: DataFrame) -> DataFrame:
    """Compute tip frequency and rate for card payments by borough, weekday and hour. Requires ``payment_type``.

    Cash tips are not recorded and null tips are unknown, so both are excluded rather than treated as zero.
    """
    tip, fare = F.col("tip_amount"), F.col("fare_usd")
    return (
        filter_dated_trips(enriched)
        .filter(
            (F.col("payment_type") == CARD_PAYMENT)
            & (fare > 0)
            & is_finite(tip)
            & (tip >= 0)
        )
        .groupBy("pickup_borough", "day_of_week", "pickup_hour")
        .agg(
            F.count("*").alias("card_trips"),
            F.count_if(tip > 0).alias("tipped_trips"),
            (F.sum(tip) / F.sum(fare).cast("double")).alias("tip_rate"),
        )
    )


def fare_percentiles(staged: DataFrame) -> DataFrame:
    """Compute exact fare percentiles and the share of fares above each fixed threshold, per pickup location."""

    def share_above(threshold: int) -> Column:
        return sum_counts(F.col("frequency"), F.col("fare_usd") > threshold) / F.sum(
            "frequency"
        )

    return exact_percentiles(
        staged,
        ["pickup_location_id"],
        "fare_usd",
        {"p50_fare": 50, "p90_fare": 90, "p99_fare": 99},
        share_above(OUTLIER_FARE).alias("outlier_share"),
        share_above(ANOMALY_FARE).alias("anomaly_share"),
    ).withColumnRenamed("value_count", "fare_count")


def route_fare_outliers(
    records: DataFrame, min_trips: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` interquartile ranges outside their route's quartiles."""
    fare = F.col("fare_usd")
    q1 = F.col("q1_fare")
    q3 = F.col("q3_fare")
    trip_fares = deduplicate_trips_up_to(records, "fare_amount").select(
        *TRIP_KEY, *ROUTE_COLUMNS, fare_usd()
    )
    trips = materialize(trip_fares.dropna(subset=[*ROUTE_COLUMNS, "fare_usd"]))
    quartiles = exact_percentiles(
        trips, ROUTE_COLUMNS, "fare_usd", {"q1_fare": 25, "q3_fare": 75}
    )
    margin = (q3 - q1) * iqr_multiplier
    direction = F.when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    return (
        trips.join(
            materialize(quartiles.filter(F.col("value_count") >= min_trips)),
            list(ROUTE_COLUMNS),
        )
        .filter(direction.isNotNull())
        .select(trip_id(), *ROUTE_COLUMNS, fare, q1, q3, direction.alias("direction"))
    )


def match_refunds(
    records: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each refund (negative fare) with its number of candidate charges and the latest charge time.

    A candidate has the same vendor and route and the opposite fare, and is at most ``lookback`` earlier.
    To avoid a range join, refunds and charges are sorted together and the candidate count is the
    difference of two running counts. Windows are partitioned by time bucket to prevent skew on busy
    routes; each refund is replicated to the few buckets that its lookback interval overlaps.
    """
    fare = F.col("fare_usd")
    pickup_micros = F.col("moment")
    lookback_micros = to_micros(lookback)
    bucket_width = max(lookback_micros // _BUCKETS_PER_MATCH_WINDOW, 1)
    start_micros = F.when(fare < 0, pickup_micros - lookback_micros).otherwise(
        pickup_micros
    )
    transactions = (
        records.select(*TRIP_KEY, *ROUTE_COLUMNS, fare_usd())
        .dropna()
        .filter(fare != 0)
        .distinct()
        .withColumns(
            {"moment": epoch_micros(F.col("pickup_datetime")), "amount": F.abs(fare)}
        )
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    floor_div(start_micros, bucket_width),
                    floor_div(pickup_micros, bucket_width),
                )
            ),
        )
    )
    bucket_window = Window.partitionBy(
        "slot", "vendor_id", *ROUTE_COLUMNS, "amount"
    ).orderBy(pickup_micros)
    running_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_lookback_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -lookback_micros - 1
    )
    charge_time = F.when(fare > 0, F.col("pickup_datetime"))
    charge_count = F.count(charge_time).over(running_window) - F.count(
        charge_time
    ).over(before_lookback_window)
    return (
        transactions.withColumns(
            {"charges": charge_count, "latest": F.max(charge_time).over(running_window)}
        )
        .filter(fare < 0)
        .groupBy(
            "vendor_id",
            F.col("pickup_datetime").alias("refund_time"),
            *ROUTE_COLUMNS,
            fare.alias("refund_usd"),
        )
        .agg(
            F.sum("charges").alias("candidate_count"),
            F.max(F.when(F.col("charges") > 0, F.col("latest"))).alias("charge_time"),
        )
    )
