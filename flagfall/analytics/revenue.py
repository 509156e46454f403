"""Revenue reports by time, location, route and fleet. Window functions run on aggregates, never on trip-level rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import count_flagged, sum_money
from flagfall.functions.clock import HOUR, to_micros, micros_between, month_index_of
from flagfall.functions.money import (
    ANOMALY_FARE,
    TOTAL_TYPE,
    cents_to_dollars,
    is_above,
    is_high_value,
    net_profit,
)
from flagfall.plans.enrichment import trip_duration_minutes
from flagfall.plans.marts import pickup_month
from flagfall.plans.trips import ROUTE_COLUMNS, filter_dated_trips
from flagfall.plans.zones import join_pickup_zone, join_zone, join_zone_as_of_pickup
from flagfall.sources.fleets import conform_fleets, normalize_provider_code


def revenue_rollup(enriched: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and anomalies by year, borough and zone, with subtotals and a grand total."""
    rollup_columns = ("pickup_year", "pickup_borough", "pickup_zone")
    # Pre-aggregate by zone, because rollup replicates each input row once per level.
    zone_totals = (
        enriched.withColumn("pickup_year", F.year("pickup_datetime"))
        .groupBy(*rollup_columns)
        .agg(
            F.count("*").alias("trips"),
            F.sum("fare_usd").alias("revenue"),
            count_flagged(is_above(F.col("fare_usd"), ANOMALY_FARE)).alias("anomalies"),
        )
    )
    level = F.lit(["zone", "borough", "year", "total"])[F.bit_count(F.grouping_id())]
    return (
        zone_totals.rollup(*rollup_columns)
        .agg(
            level.alias("level"),
            F.sum("trips").alias("total_trips"),
            sum_money(F.col("revenue")).alias("total_revenue"),
            F.sum("anomalies").alias("total_anomalies"),
        )
        .select(
            "level", *rollup_columns, "total_trips", "total_revenue", "total_anomalies"
        )
    )


def revenue_growth(enriched: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per borough, with month-over-month and year-over-year growth.

    Growth is null unless the comparison calendar month has positive revenue; missing months are not forward-filled.
    """
    revenue = F.col("total_revenue")
    month = F.col("report_month")
    borough_window = Window.partitionBy("pickup_borough").orderBy(month_index_of(month))
    ytd_window = Window.partitionBy("pickup_borough", F.year(month)).orderBy(month)

    def growth_rate(lag_months: int) -> Column:
        prior_revenue = F.max(revenue).over(
            borough_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(
            prior_revenue > 0,
            (revenue - prior_revenue).cast("double") / prior_revenue.cast("double"),
        )

    monthly = filter_dated_trips(enriched).groupBy(pickup_month(), "pickup_borough")
    return monthly.agg(sum_money(F.col("fare_usd")).alias("total_revenue")).withColumns(
        {
            "month_growth": growth_rate(1),
            "year_growth": growth_rate(12),
            "year_to_date_revenue": F.sum(revenue).over(ytd_window).cast(TOTAL_TYPE),
        }
    )


def top_zones_by_profit(enriched: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each month's ``top_n`` pickup zones by profit from high-value trips, with their share of that profit."""
    zone_totals = (
        filter_dated_trips(enriched)
        .filter(is_high_value(F.col("fare_usd")))
        .groupBy(pickup_month(), "pickup_borough", "pickup_zone")
        .agg(F.count("*").alias("high_value_trips"), F.sum("fare_usd").alias("fares"))
    )
    month_window = Window.partitionBy("report_month")
    return zone_totals.select(
        "report_month",
        F.row_number()
        .over(month_window.orderBy(F.desc("fares"), "pickup_borough", "pickup_zone"))
        .alias("zone_rank"),
        "pickup_borough",
        "pickup_zone",
        "high_value_trips",
        net_profit(F.col("fares")).alias("net_profit"),
        (
            F.col("fares").cast("double")
            / F.sum("fares").over(month_window).cast("double")
        ).alias("profit_share"),
    ).filter(F.col("zone_rank") <= top_n)


def route_matrix(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and mean duration by origin and destination zone name, with reverse-direction trip counts."""
    origin_columns = ("pickup_borough", "pickup_zone")
    destination_columns = ("dropoff_borough", "dropoff_zone")
    minutes = F.when(trip_duration_minutes() >= 0, trip_duration_minutes())
    # Pre-aggregate by location id so that zone names are looked up once per route.
    route_totals = staged.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.sum("fare_usd").alias("revenue"),
        F.sum(minutes).alias("minutes"),
        F.count(minutes).alias("timed_trips"),
    )
    routes = (
        join_zone(join_zone(route_totals, zones, "pickup"), zones, "dropoff")
        .groupBy(*origin_columns, *destination_columns)
        .agg(
            F.sum("trips").alias("total_trips"),
            sum_money(F.col("revenue")).alias("total_revenue"),
            F.try_divide(F.sum("minutes"), F.sum("timed_trips")).alias(
                "avg_duration_minutes"
            ),
        )
    )
    origin = F.array(*origin_columns)
    destination = F.array(*destination_columns)
    trip_count = F.col("total_trips")
    bidirectional_count = F.sum(trip_count).over(
        Window.partitionBy(
            F.least(origin, destination), F.greatest(origin, destination)
        )
    )
    return routes.withColumn(
        "return_trips",
        F.when(origin == destination, trip_count).otherwise(
            bidirectional_count - trip_count
        ),
    )


def fleet_market_share(fleets: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Compute each fleet's share of trips per month and borough, deduplicating on fleet, timestamps and locations."""
    trips = (
        filter_dated_trips(conform_fleets(fleets))
        .select("taxi_type", "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS)
        .distinct()
    )
    by_fleet = join_zone(trips, zones).groupBy(
        pickup_month(), "pickup_borough", "taxi_type"
    )
    counts = by_fleet.agg(F.count("*").alias("trip_count"))
    market_total = F.sum("trip_count").over(
        Window.partitionBy("report_month", "pickup_borough")
    )
    return counts.withColumn("market_share", F.col("trip_count") / market_total)


def restatement_impact(staged: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Aggregate monthly trips and revenue where the borough as of pickup differs from the current borough."""
    trips_as_of_pickup = join_zone_as_of_pickup(
        filter_dated_trips(staged), zone_history
    ).select(
        pickup_month(),
        "pickup_location_id",
        "fare_usd",
        F.col("pickup_borough").alias("borough_then"),
    )
    return (
        join_pickup_zone(trips_as_of_pickup, zone_history)
        .filter(F.col("borough_then") != F.col("pickup_borough"))
        .groupBy(
            "report_month", "borough_then", F.col("pickup_borough").alias("borough_now")
        )
        .agg(
            F.count("*").alias("moved_trips"),
            sum_money(F.col("fare_usd")).alias("moved_revenue"),
        )
    )


def driver_pay(app_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute fares, driver pay, driver share and hourly pay by month, dispatch base and pickup borough.

    Rides are deduplicated and must have a positive fare, a positive duration and non-null pay.
    Tips are excluded. Invalid rows are filtered out before the deduplication shuffle.
    """
    rides = (
        app_trips.select(
            normalize_provider_code(app_trips, "dispatching_base_num").alias(
                "provider"
            ),
            "pickup_datetime",
            "dropoff_datetime",
            F.col("pulocationid").alias("pickup_location_id"),
            "dolocationid",
            cents_to_dollars(F.col("fare_cents")).alias("fare"),
            cents_to_dollars(F.col("driver_pay_cents")).alias("pay"),
        )
        .filter("fare > 0 AND pay IS NOT NULL AND dropoff_datetime > pickup_datetime")
        .distinct()
    )
    total_hours = F.sum(
        micros_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
        / to_micros(HOUR)
    )
    total_fare = sum_money(F.col("fare"))
    total_pay = sum_money(F.col("pay"))
    return (
        join_zone(rides, zones)
        .groupBy(pickup_month(), "provider", "pickup_borough")
        .agg(
            F.count("*").alias("ride_count"),
            total_fare.alias("total_fare"),
            total_pay.alias("total_pay"),
            (total_pay.cast("double") / total_fare.cast("double")).alias(
                "driver_share"
            ),
            (total_pay.cast("double") / total_hours).alias("pay_per_hour"),
        )
    )
