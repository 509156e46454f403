"""Tests for the staging load strategies across successive runs."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest

from flagfall.operators.merge import SchemaChangeError
from flagfall.plans import quarantine, staging
from flagfall.plans.layout import get_staging_table
from flagfall.plans.trips import WIDE_TRIP_KEY, stg_taxi_trips
from flagfall.quality.checks import DataTestError
from flagfall.warehouse.environment import BRONZE, SILVER
from tests.comparison import assert_same_table
from tests.odd_tables import generate_edge_case_trips
from tests.samples import (
    EDGE_TRIPS,
    at,
    row_multiset,
    list_data_files,
    make_raw_df,
    records,
    make_trip,
)

HIGH_WATER_MARK = "2024-02-03 09:00:00"
NEWER_TRIP = make_trip("2024-02-03 09:00:00.001")
LATE_OR_UNDATED_TRIPS = [
    make_trip(HIGH_WATER_MARK, vendor=2),
    make_trip("2023-06-15 12:00"),
    make_trip(None, vendor=3),
]


@pytest.fixture
def table(spark, warehouse):
    staging_table = get_staging_table(warehouse)
    staging.load_incrementally(staging_table, records(spark, EDGE_TRIPS))
    return staging_table


def collect_staged_rows(spark, trips):
    return row_multiset(stg_taxi_trips(records(spark, trips)))


def test_wide_key_distinguishes_trips_with_same_pickup_time(spark):
    assert stg_taxi_trips(records(spark, EDGE_TRIPS)).count() == 9
    assert (
        len(
            row_multiset(
                stg_taxi_trips(records(spark, EDGE_TRIPS), WIDE_TRIP_KEY), "trip_id"
            )
        )
        == 11
    )


def test_staging_is_invariant_to_order_partitioning_and_duplicates(spark):
    trips = generate_edge_case_trips(Random(3), 300)
    shuffled_df = records(
        spark, Random(4).sample(trips * 2, 2 * len(trips))
    ).repartition(5)
    assert_same_table(
        stg_taxi_trips(shuffled_df).toArrow(),
        stg_taxi_trips(records(spark, trips)).toArrow(),
    )


def test_incremental_load_adds_only_newer_trips_and_rerun_changes_no_files(
    spark, table
):
    assert staging.read_high_water_mark(table) == at(HIGH_WATER_MARK)
    batch_df = records(spark, [*EDGE_TRIPS, NEWER_TRIP, *LATE_OR_UNDATED_TRIPS])
    staging.load_incrementally(table, batch_df)
    assert row_multiset(table.read()) == collect_staged_rows(
        spark, [*EDGE_TRIPS, NEWER_TRIP]
    )
    files_before = list_data_files(table.path)
    staging.load_incrementally(table, batch_df)
    assert list_data_files(table.path) == files_before


def test_deleting_future_trip_restores_high_water_mark(spark, table):
    staging.load_incrementally(table, records(spark, [make_trip("2041-01-01")]))
    assert staging.read_high_water_mark(table) == at("2041-01-01")
    table.rewrite(table.read([204101]).limit(0), [204101])
    assert staging.read_high_water_mark(table) == at(HIGH_WATER_MARK)


def test_table_with_only_undated_trips_has_no_high_water_mark(spark, warehouse):
    table = get_staging_table(warehouse)
    for trips in ([make_trip(None)], LATE_OR_UNDATED_TRIPS):
        staging.load_incrementally(table, records(spark, trips))
    assert row_multiset(table.read()) == collect_staged_rows(
        spark, [make_trip(None), *LATE_OR_UNDATED_TRIPS]
    )


def test_load_new_files_keeps_late_rows_and_deduplicates_against_existing_records(
    spark, table
):
    duplicates = [
        make_trip("2024-01-01 10:00:59", seconds=5000),
        make_trip("2024-01-31 23:59:30", seconds=1),
    ]
    staging.load_new_files(
        table,
        records(spark, [*LATE_OR_UNDATED_TRIPS, *duplicates]),
        lambda: records(spark, EDGE_TRIPS),
    )
    assert row_multiset(table.read()) == collect_staged_rows(
        spark, [*EDGE_TRIPS, *LATE_OR_UNDATED_TRIPS, *duplicates]
    )


def test_backfill_ignores_high_water_mark_and_loads_only_target_year(spark, table):
    staging.backfill_year(
        table,
        make_raw_df(spark, [*LATE_OR_UNDATED_TRIPS, make_trip("2022-01-01")]),
        2023,
    )
    assert row_multiset(table.read()) == collect_staged_rows(
        spark, [*EDGE_TRIPS, make_trip("2023-06-15 12:00")]
    )


def test_full_refresh_replaces_all_rows(spark, table):
    assert row_multiset(
        staging.full_refresh(table, records(spark, LATE_OR_UNDATED_TRIPS))
    ) == collect_staged_rows(spark, LATE_OR_UNDATED_TRIPS)


def test_incremental_load_fails_on_schema_change_or_duplicate_trips(spark, warehouse):
    staged_df = stg_taxi_trips(records(spark, EDGE_TRIPS))
    for existing_df, error in (
        (staged_df.drop("tip_amount"), SchemaChangeError),
        (staged_df.union(staged_df), DataTestError),
    ):
        with pytest.raises(error):
            staging.load_incrementally(
                get_staging_table(warehouse).replace(existing_df),
                records(spark, [NEWER_TRIP]),
            )


def test_failed_or_skipped_data_tests_rerun_until_they_pass(spark, table):
    batch_df = records(spark, [*EDGE_TRIPS, NEWER_TRIP])
    table.append(stg_taxi_trips(records(spark, EDGE_TRIPS[:1])))
    staging.append_new_trips(table, batch_df)
    for _ in range(2):
        with pytest.raises(DataTestError, match="trip_id_unique"):
            staging.load_incrementally(table, batch_df)
    staging.backfill_year(table, make_raw_df(spark, EDGE_TRIPS), 2024)
    assert row_multiset(table.read()) == collect_staged_rows(
        spark, [*EDGE_TRIPS, NEWER_TRIP]
    )


def test_incremental_load_appends_without_rewriting_files(spark, table):
    files_before = list_data_files(table.path)
    staging.load_incrementally(table, records(spark, [NEWER_TRIP]))
    assert files_before < list_data_files(table.path)


def test_late_rows_are_deduplicated_against_stored_rows_using_unrounded_fares(
    spark, warehouse
):
    table = get_staging_table(warehouse)
    higher_fare_trip = make_trip(HIGH_WATER_MARK, fare=10.002, tip=1.0)
    lower_fare_trip = make_trip(HIGH_WATER_MARK, fare=10.001, tip=2.0)
    staging.load_new_files(
        table,
        records(spark, [higher_fare_trip, NEWER_TRIP]),
        lambda: records(spark, []),
    )
    for late_trip in (lower_fare_trip, higher_fare_trip):
        staging.load_new_files(
            table,
            records(spark, [late_trip]),
            lambda: pytest.fail("bronze was read again"),
        )
    assert row_multiset(table.read()) == collect_staged_rows(
        spark, [lower_fare_trip, NEWER_TRIP]
    )


def test_view_matches_staging_and_reflects_bronze_appends(spark, sql_warehouse):
    trips = generate_edge_case_trips(Random(5), 200)
    bronze = sql_warehouse.table(BRONZE, "yellow").replace(
        make_raw_df(spark, trips[:50])
    )
    view = staging.publish_staging_view(sql_warehouse, bronze.catalog_name)
    assert_same_table(
        spark.table(view).toArrow(),
        stg_taxi_trips(records(spark, trips[:50])).toArrow(),
    )
    bronze.append(make_raw_df(spark, trips[50:]))
    assert_same_table(
        spark.table(view).toArrow(), stg_taxi_trips(records(spark, trips)).toArrow()
    )
    assert not list_data_files(sql_warehouse.folder(SILVER))


def test_quarantine_stores_rejected_rows_unchanged_with_first_failure_reason(
    spark, warehouse
):
    accepted = make_trip("2024-01-05 08:00", fare=-0.004)
    rejected = {
        make_trip(None, fare=None): "no_pickup",
        make_trip("2041-01-01", seconds=-1, file_year=2024): "future_pickup",
        make_trip("2024-01-05 08:00", seconds=-1, fare=-3.0): "bad_duration",
        make_trip("2024-01-05 08:00", seconds=1, fare=1e20): "bad_fare",
        accepted: "duplicate",
    }
    for _ in range(2):
        quarantine.stage_with_quarantine(
            warehouse, make_raw_df(spark, [accepted, *rejected])
        )
    assert row_multiset(
        get_staging_table(warehouse).read(), "dropoff_datetime", "fare_usd"
    ) == row_multiset([(accepted.dropoff, Decimal(0))])
    quarantine_df = warehouse.table(SILVER, quarantine.QUARANTINE).read()
    assert row_multiset(quarantine_df) == row_multiset(
        (*row, reason) for row, reason in rejected.items()
    )
