"""Entry points that run each report on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import demand, estimates, fares, revenue, timeline
from flagfall.plans.inputs import (
    read_enriched_pickups,
    enriched_trips,
    read_zones,
    staged_trips,
)
from flagfall.plans.zones import build_zone_history
from flagfall.sources.fleets import read_fleets, read_trip_records
from flagfall.sources.tables import FILE_COLUMNS, read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and anomalies by year, borough and zone, with subtotals and a grand total."""
    return revenue.revenue_rollup(enriched_trips(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date revenue per borough, with month-over-month and year-over-year growth."""
    return revenue.revenue_growth(enriched_trips(spark, data_dir))


def top_zones_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup zones per month by net profit from high-value trips."""
    return revenue.top_zones_by_profit(enriched_trips(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and mean duration by pickup and drop-off zone, with reverse-direction trip counts."""
    return revenue.route_matrix(
        staged_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def fleet_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's share of trips per month and pickup borough."""
    return revenue.fleet_market_share(
        read_fleets(spark, data_dir), read_zones(spark, data_dir)
    )


def app_driver_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute app drivers' hourly pay and share of fares by month, dispatch base and borough."""
    return revenue.driver_pay(
        read_table(spark, data_dir, "fhvhv_trips"), read_zones(spark, data_dir)
    )


def zone_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue that change borough when history is restated with the current zones."""
    zone_history = build_zone_history(read_table(spark, data_dir, "zone_releases"))
    return revenue.restatement_impact(staged_trips(spark, data_dir), zone_history)


def demand_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete hour-by-weekday demand grid for each zone and flag its peak hour."""
    return demand.build_weekly_demand_grid(read_enriched_pickups(spark, data_dir))


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per borough and flag large deviations from the rolling baseline for that weekday."""
    return demand.detect_daily_anomalies(read_enriched_pickups(spark, data_dir))


def tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip frequency and rate for card payments by pickup borough, weekday and hour."""
    return fares.tip_rates(enriched_trips(spark, data_dir, "payment_type"))


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare percentiles per pickup location to evaluate the fixed outlier and anomaly thresholds."""
    return fares.fare_percentiles(staged_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-route fare outliers, which the fixed thresholds can miss."""
    return fares.route_fare_outliers(read_trip_records(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund (negative fare) to the charge it reverses, if any."""
    return fares.match_refunds(read_trip_records(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day and borough as a measure of the required fleet size."""
    return timeline.peak_concurrent_trips(read_enriched_pickups(spark, data_dir))


def vendor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long gaps in each meter vendor's feed and count other vendors' trips during each gap."""
    return timeline.vendor_outages(read_trip_records(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per monthly file, per year and overall, without deduplicating."""
    return estimates.approx_distinct_trips(
        read_trip_records(spark, data_dir, *FILE_COLUMNS)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per month and borough to monitor the raw trips for drift."""
    return estimates.approx_fare_quantiles(
        read_trip_records(spark, data_dir), read_zones(spark, data_dir)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes across all four fleets."""
    return estimates.find_frequent_routes(read_fleets(spark, data_dir))
