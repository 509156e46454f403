"""Warehouse jobs that run on the input tables in a data directory.

Each job writes to a new scratch warehouse and returns the result read back from it.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_money
from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.functions.money import TOTAL_TYPE
from flagfall.operators.inspection import distinct_values, preview
from flagfall.plans import (
    build,
    development,
    enrichment,
    layout,
    marts,
    quarantine,
    refresh,
    staging,
    trips,
    zones,
)
from flagfall.plans.inputs import (
    read_enriched_pickups,
    enriched_trips,
    read_revisions,
    read_zones,
    staged_trips,
)
from flagfall.plans.layout import (
    get_business_performance_table,
    get_enriched_table,
    get_staging_table,
    get_zone_history_table,
)
from flagfall.plans.withdrawal import withdraw_file
from flagfall.quality.checks import check_not_null, enforce_data_tests
from flagfall.session import create_local_df
from flagfall.sources.fleets import read_fleets, read_trip_records, trip_records
from flagfall.sources.records import extract_yellow_trip_records
from flagfall.sources.seed import ZONE_LOOKUP
from flagfall.sources.tables import read_table
from flagfall.warehouse.environment import GOLD, SILVER, Warehouse, materialize_table
from flagfall.warehouse.upsert import upsert

# The zone lookup carries no date, so its snapshot is taken at a fixed time to keep runs reproducible.
LOOKUP_AS_OF = datetime(2025, 1, 2)


def snp_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 zone history by running one snapshot per zone release."""
    table = get_zone_history_table(Warehouse.scratch(spark))
    releases = read_table(spark, data_dir, "zone_releases")
    for as_of in distinct_values(releases, zones.RELEASED_AT):
        release = releases.where(
            F.col(zones.RELEASED_AT) == timestamp_ntz_literal(as_of)
        ).drop(zones.RELEASED_AT)
        zones.snapshot_zones(table, release, as_of)
    return table.read() if table.exists() else zones.build_zone_history(releases)


def stg_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the raw yellow trips into a typed, keyed and deduplicated staging table."""
    return staging.full_refresh(
        get_staging_table(Warehouse.scratch(spark)), read_trip_records(spark, data_dir)
    )


def stg_trips_wide_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging with a wider key that distinguishes trips with the same pickup time."""
    table = get_staging_table(Warehouse.scratch(spark))
    return staging.full_refresh(
        table, read_trip_records(spark, data_dir), trips.WIDE_TRIP_KEY
    )


def stg_from_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging from schemaless records whose field names and types drift."""
    records = extract_yellow_trip_records(read_table(spark, data_dir, "bronze_records"))
    return staging.full_refresh(get_staging_table(Warehouse.scratch(spark)), records)


def stg_taxi_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging with one high-water mark load per file year, each reading all files up to that year."""
    table = get_staging_table(Warehouse.scratch(spark))
    raw = read_table(spark, data_dir, "yellow_taxi_trips")
    for year in distinct_values(raw, "file_year"):
        staging.load_incrementally(
            table, trip_records(raw.where(F.col("file_year") <= year))
        )
    return table.read() if table.exists() else staged_trips(spark, data_dir)


def stg_trips_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging one file year at a time, keeping late-arriving rows so the result matches a full load."""
    table = get_staging_table(Warehouse.scratch(spark))
    records = read_trip_records(spark, data_dir, "file_year")
    file_year = F.col("file_year")
    for year in distinct_values(records, "file_year"):
        staging.load_new_files(
            table,
            records.where(file_year == year),
            partial(records.where, file_year < year),
        )
    return table.read() if table.exists() else staged_trips(spark, data_dir)


def backfill_earlier_year(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Load staging without the files for ``year``, then backfill that year."""
    table = get_staging_table(Warehouse.scratch(spark))
    raw = read_table(spark, data_dir, "yellow_taxi_trips")
    staging.overwrite_trips(table, trip_records(raw.where(F.col("file_year") != year)))
    staging.backfill_year(table, raw, year)
    return table.read()


def upsert_trip_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, then upsert each batch of trip revisions into it."""
    table = staging.overwrite_trips(
        get_staging_table(Warehouse.scratch(spark)), read_trip_records(spark, data_dir)
    )
    staging.apply_revisions(table, read_revisions(spark, data_dir))
    return table.read()


def stg_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the valid trips, and report each monthly file's rows and fares by outcome."""
    return quarantine.stage_with_quarantine(
        Warehouse.scratch(spark), read_table(spark, data_dir, "yellow_taxi_trips")
    )


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten staged trips by ``trip_id`` and the total trip count, as a spot check."""
    return preview(staged_trips(spark, data_dir), order_by=["trip_id"])


def int_taxi_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source table for all marts: staged trips enriched with pickup borough, zone and duration."""
    warehouse = Warehouse.scratch(spark)
    history = zones.snapshot_zones(
        get_zone_history_table(warehouse), read_zones(spark, data_dir), LOOKUP_AS_OF
    )
    table = get_enriched_table(warehouse)
    upsert(
        table,
        enrichment.int_taxi_enriched(staged_trips(spark, data_dir), history.read()),
        ["trip_id"],
        "ignore",
    )
    return table.read()


def int_taxi_enriched_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched table from the first zone release, then restate it with the latest names."""
    warehouse = Warehouse.scratch(spark)
    table = get_enriched_table(warehouse)
    history = get_zone_history_table(warehouse)
    staging_table = staging.overwrite_trips(
        get_staging_table(warehouse), read_trip_records(spark, data_dir)
    )
    all_releases = read_table(spark, data_dir, "zone_releases")
    first_release = all_releases.where(
        F.col(zones.RELEASED_AT) == all_releases.agg(F.min(zones.RELEASED_AT)).scalar()
    )
    for releases in (first_release, all_releases):
        enrichment.update_enriched(
            table, staging_table, zones.merge_zone_snapshots(history, releases).read()
        )
    return table.read()


def enrich_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with the borough and zone that were valid at its pickup time."""
    pickups = trips.deduplicate_trips_up_to(
        read_trip_records(spark, data_dir), "pickup_location_id"
    )
    history = zones.build_zone_history(read_table(spark, data_dir, "zone_releases"))
    keyed_pickups = pickups.select(
        trips.trip_id(), "pickup_datetime", "pickup_location_id"
    )
    return zones.join_zone_as_of_pickup(keyed_pickups, history)


def all_fleet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the trips of all four fleets into one silver table."""
    conformed = enrichment.all_fleet_trips(
        read_fleets(spark, data_dir), read_zones(spark, data_dir)
    )
    return materialize_table(
        conformed, Warehouse.scratch(spark), SILVER, "all_fleet_trips"
    )


def _materialize_gold(df: DataFrame, name: str) -> DataFrame:
    return materialize_table(df, Warehouse.scratch(df.sparkSession), GOLD, name)


def fct_business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the gold table of trips, revenue, tips and revenue per trip by month and borough."""
    mart = _materialize_gold(
        marts.fct_business_performance(enriched_trips(spark, data_dir)),
        layout.BUSINESS_PERFORMANCE,
    )
    return enforce_data_tests(mart, build.TABLE_TESTS[layout.BUSINESS_PERFORMANCE])


def fct_demand_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of trips by hour of day, weekday, pickup borough and zone."""
    return _materialize_gold(
        marts.fct_demand_analysis(read_enriched_pickups(spark, data_dir)), layout.DEMAND
    )


def fct_trip_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip-level gold table with net profit and a high-value flag."""
    return _materialize_gold(
        marts.fct_trip_analysis(enriched_trips(spark, data_dir)), layout.TRIP_ANALYSIS
    )


def fct_outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip-level gold table that flags fares above 100 dollars."""
    return _materialize_gold(
        marts.fct_outlier_detection(enriched_trips(spark, data_dir)), layout.OUTLIERS
    )


def fct_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip-level gold table that flags fares above 200 dollars."""
    return _materialize_gold(
        marts.fct_anomaly_detection(enriched_trips(spark, data_dir)), layout.ANOMALIES
    )


def fct_taxi_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored anomaly table into a gold table of trips, revenue and anomalies by month and borough."""
    anomalies = fct_anomaly_detection(spark, data_dir)
    mart = marts.fct_taxi_monthly_performance(anomalies.drop("is_anomaly"), anomalies)
    return _materialize_gold(mart, layout.MONTHLY_PERFORMANCE)


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply trip revisions to the business performance mart; ``refreshed`` flags the recomputed months."""
    warehouse = Warehouse.scratch(spark)
    enriched = get_enriched_table(warehouse).replace(
        enriched_trips(spark, data_dir, clustered=True), clustered=True
    )
    mart = get_business_performance_table(warehouse).replace(
        marts.fct_business_performance(enriched.read())
    )
    revisions = read_revisions(spark, data_dir)
    months = refresh.apply_revisions_to_business_performance(
        warehouse, revisions, read_zones(spark, data_dir)
    )
    return mart.read().withColumn("refreshed", refresh.in_months(months))


def build_with_test_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly marts with an extra not-null test on the dropoff time, and return the build report.

    The report covers the trip tables and their tests, whether or not the build failed.
    """
    try:
        report = build.build_medallion(
            Warehouse.scratch(spark),
            read_table(spark, data_dir, "yellow_taxi_trips"),
            read_zones(spark, data_dir),
            LOOKUP_AS_OF,
            leave_out={layout.DEMAND, layout.TRIP_ANALYSIS, layout.OUTLIERS},
            extra_tests={
                layout.ANOMALIES: {
                    "dropoff_not_null": lambda mart: check_not_null(
                        mart, "dropoff_datetime"
                    )
                }
            },
        )
    except build.BuildFailed as exc:
        report = exc.report
    return report.to_frame(spark).where(
        ~F.col("node").isin(ZONE_LOOKUP, layout.ZONE_HISTORY)
    )


def build_with_user_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, row count and revenue of two chained pandas marts after each of three full builds.

    The first build excludes the latest year's files, and the second adds a not-null test on the staged dropoff time.
    """
    warehouse = Warehouse.scratch(spark)
    raw = read_table(spark, data_dir, "yellow_taxi_trips")
    schema = enriched_trips(spark, data_dir).schema.toNullable()
    user_marts = [
        build.UserMart("user_timed_trips", layout.ENRICHED, marts.timed_trips, schema),
        build.UserMart(
            "user_costly_trips", "user_timed_trips", marts.costly_trips, schema
        ),
    ]
    prior_years_raw = raw.where(
        F.col("file_year") < raw.agg(F.max("file_year")).first()[0]
    )
    dropoff_tests = {
        layout.STAGING: {
            "dropoff_not_null": lambda staged: check_not_null(
                staged, "dropoff_datetime"
            )
        }
    }
    rebuild = partial(
        build.build_medallion, warehouse, full_refresh=True, user_marts=user_marts
    )
    metrics = []
    for run, (source, tests) in enumerate(
        [(prior_years_raw, None), (raw, dropoff_tests), (raw, None)], 1
    ):
        try:
            report = rebuild(
                source, read_zones(spark, data_dir), LOOKUP_AS_OF, extra_tests=tests
            )
        except build.BuildFailed as exc:
            report = exc.report
        for table in (
            layout.get_model_table(warehouse, mart.name) for mart in user_marts
        ):
            totals = (
                table.read().agg(F.count("*"), sum_money(F.col("fare_usd"))).first()
            )
            metrics.append(
                (
                    run,
                    table.name,
                    "skipped" if table in report.skipped else "built",
                    *totals,
                )
            )
    metrics_schema = f"run int, table_name string, status string, row_count bigint, revenue_total {TOTAL_TYPE}"
    return create_local_df(spark, metrics, metrics_schema)


def withdraw_bronze_file(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Build the warehouse, withdraw one monthly file, and return the outcome for each trip in that file."""
    warehouse = Warehouse.scratch(spark)
    raw = read_table(spark, data_dir, "yellow_taxi_trips")
    build.build_medallion(warehouse, raw, read_zones(spark, data_dir), LOOKUP_AS_OF)
    return withdraw_file(warehouse, raw, year, month)


def dev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a 1% sample of production trips, stratified by month and borough, to dev and return it."""
    prod = Warehouse.scratch(spark)
    materialize_table(enriched_trips(spark, data_dir), prod, SILVER, layout.ENRICHED)
    sample = development.copy_sample_to_dev(prod, prod.environment("dev"))
    return sample.select(
        "trip_id", "report_month", "pickup_borough", "fare_usd", "sample_weight"
    )
