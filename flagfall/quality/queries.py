"""Data test and audit jobs that run on the input tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import inspection
from flagfall.plans.enrichment import enrich_from_lookup
from flagfall.plans.inputs import read_revisions, read_zones, staged_trips
from flagfall.plans.layout import BUSINESS_PERFORMANCE, STAGING
from flagfall.plans.marts import fct_business_performance
from flagfall.plans.trips import ROUTE_COLUMNS, trip_id
from flagfall.quality import audits, checks
from flagfall.sources.fleets import read_fleets, read_trip_records
from flagfall.sources.tables import FILE_COLUMNS, read_table
from flagfall.warehouse.environment import GOLD, SILVER, Warehouse, materialize_table

REQUIRED_COLUMNS = (
    "trip_id",
    "fare_usd",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys in the raw trips."""
    return checks.check_unique(
        read_trip_records(spark, data_dir).select(trip_id()), "trip_id"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged trips with nulls in required columns, returning one row per trip and null column."""
    return checks.check_not_null(
        staged_trips(spark, data_dir), *REQUIRED_COLUMNS
    ).select("trip_id", "column_name")


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw column has at least one non-null value, per monthly file and overall."""
    raw_df = read_table(spark, data_dir, "yellow_taxi_trips")
    return checks.count_non_nulls(
        raw_df,
        [name for name in raw_df.columns if name not in FILE_COLUMNS],
        by=FILE_COLUMNS,
    )


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 1, 2),
    max_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Report data freshness for each fleet. Future-dated rows do not count toward freshness."""
    return audits.audit_fleet_freshness(read_fleets(spark, data_dir), as_of, max_age)


def check_zone_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs that are referenced by trips but missing from the zone lookup."""
    return audits.find_unmatched_locations(
        read_fleets(spark, data_dir), read_zones(spark, data_dir)
    )


def row_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of identical raw rows to measure exact duplicates."""
    return inspection.count_row_occurrences(
        read_table(spark, data_dir, "yellow_taxi_trips")
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monthly file: row count, duplicates and out-of-month rows."""
    return audits.audit_files(read_fleets(spark, data_dir))


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load, the raw rows dropped by the high-water mark filter and the trips permanently lost."""
    return audits.late_rows(read_trip_records(spark, data_dir, "file_year"))


def trip_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip keys shared by distinct records, and the revenue lost when staging deduplicates them."""
    return audits.find_key_collisions(read_trip_records(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted trips, updated trips and the revenue change per revision batch and month."""
    return audits.compute_revision_impact(
        read_trip_records(spark, data_dir), read_revisions(spark, data_dir)
    )


def fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare drift between each monthly file and the previous month."""
    return audits.compute_fare_drift(read_trip_records(spark, data_dir, *FILE_COLUMNS))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and dollar amounts across bronze and the materialized silver and gold tables."""
    warehouse = Warehouse.scratch(spark)
    silver_df = materialize_table(
        staged_trips(spark, data_dir), warehouse, SILVER, STAGING
    )
    mart_df = fct_business_performance(
        enrich_from_lookup(silver_df, read_zones(spark, data_dir))
    )
    gold_df = materialize_table(mart_df, warehouse, GOLD, BUSINESS_PERFORMANCE)
    return audits.reconcile_layers(
        read_trip_records(spark, data_dir), silver_df, gold_df
    )
