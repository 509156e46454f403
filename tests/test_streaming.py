"""Streaming results are consistent across micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import PySparkException
from flagfall.plans.layout import (
    get_business_performance_table,
    get_staging_table,
    get_trip_table,
)
from flagfall.plans.trips import stg_taxi_trips
from flagfall.queries import discover_queries
from flagfall.sources.tables import SCHEMAS
from flagfall.streaming import loads, queries, reports, runner
from flagfall.warehouse.environment import GOLD
from flagfall.warehouse.table import Partitioning
from tests.odd_tables import odd_tables
from tests.samples import (
    at,
    row_multiset,
    list_data_files,
    records,
    track_shuffled_rows,
    make_trip,
    write_parquet,
    write_tables,
    zones,
)

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
}


@pytest.fixture(scope="module")
def three_files(tmp_path_factory) -> str:
    """Write the edge-case tables, splitting each streaming source randomly across three files."""
    input_dir = tmp_path_factory.mktemp("arrivals")
    tables = odd_tables()
    for name in ("yellow_taxi_trips", "bronze_records"):
        rows = tables.pop(name)
        Random(2).shuffle(rows)
        for part in range(3):
            write_parquet(
                input_dir / f"{name}.parquet" / f"{part}.parquet",
                rows[part::3],
                SCHEMAS[name],
            )
    return write_tables(input_dir, tables)


def test_write_batch_is_atomic_and_idempotent(spark, tmp_path):
    batch_df = spark.range(4, numPartitions=2)
    with pytest.raises(PySparkException, match="broken"):
        runner.write_batch(
            batch_df.selectExpr("if(id = 3, raise_error('broken'), id) AS id"),
            str(tmp_path),
            "batch=0",
        )
    assert not (tmp_path / "batch=0").exists()
    runner.write_batch(batch_df, str(tmp_path), "batch=0")
    written_files = list_data_files(tmp_path / "batch=0")
    runner.write_batch(batch_df, str(tmp_path), "batch=0")
    assert list_data_files(tmp_path / "batch=0") == written_files
    assert row_multiset(spark.read.parquet(str(tmp_path)), "id") == row_multiset(
        batch_df
    )


@pytest.fixture
def deliver(spark, tmp_path) -> Callable:
    """Provide a helper that adds an input file, with an mtime a year before the previous one, and returns the file stream."""
    input_dir = tmp_path / "inbox"

    def add_input_file(*trips):
        file_index = len(list(input_dir.glob("*.parquet")))
        mtime = 1_700_000_000 - file_index * 365 * 86400
        os.utime(
            write_parquet(input_dir / f"{file_index}.parquet", trips), (mtime, mtime)
        )
        return runner.stream_files(spark, str(input_dir), SCHEMAS["yellow_taxi_trips"])

    return add_input_file


def test_staging_processes_each_file_once_and_applies_high_water_mark(
    spark, warehouse, deliver, tmp_path
):
    table = get_staging_table(warehouse)
    initial_trips = [make_trip("2024-01-10"), make_trip(None)]
    newer_trips = [make_trip("2024-01-11")]
    for batch in (
        initial_trips,
        [
            *newer_trips,
            make_trip("2024-01-09"),
            make_trip("2024-01-10", vendor=2),
            make_trip(None, vendor=2),
        ],
    ):
        loads.stream_staging(deliver(*batch), table, str(tmp_path / "progress"))
    assert row_multiset(table.read()) == row_multiset(
        stg_taxi_trips(records(spark, [*initial_trips, *newer_trips]))
    )


@pytest.mark.parametrize("keep_late_rows", [False, True])
def test_stage_landed_files_handles_schema_drift(
    spark, warehouse, tmp_path, keep_late_rows
):
    table = get_staging_table(warehouse)
    landing_dir = tmp_path / "bronze files"
    first_trip = make_trip("2024-01-10")
    newer_trip = make_trip("2024-02-01")
    late_trip = make_trip("2024-01-09")
    drifted_schema = SCHEMAS["yellow_taxi_trips"].replace(
        "fare_amount double", "Fare_Amount bigint"
    )
    input_files = {
        "month=01/green_a": ([make_trip("2024-06-01")], SCHEMAS["green_taxi_trips"]),
        "month=01/yellow_a": ([first_trip], SCHEMAS["yellow_taxi_trips"]),
        "month=02/yellow_b": (
            [row._replace(fare=10) for row in (newer_trip, late_trip)],
            drifted_schema,
        ),
    }
    for name, (rows, schema) in input_files.items():
        write_parquet(landing_dir / "year=2024" / f"{name}.parquet", rows, schema)
        loads.stage_landed_files(
            str(landing_dir), table, str(tmp_path / "progress"), keep_late_rows
        )
    assert row_multiset(table.read()) == row_multiset(
        stg_taxi_trips(
            records(spark, [first_trip, newer_trip, *[late_trip] * keep_late_rows])
        )
    )


def test_zone_rename_does_not_duplicate_alerts(spark, warehouse, deliver, tmp_path):
    alerts_table = get_trip_table(warehouse, "alerts", GOLD)
    high_fare_trip = make_trip("2024-01-10", fare=200.004)
    for zone_name, batch in (
        ("Old", [high_fare_trip, make_trip("2024-01-11", fare=100.004)]),
        ("New", [high_fare_trip, make_trip(None, fare=201.0)]),
    ):
        zones_df = zones(spark, [(1, "Harbour", zone_name, None)])
        loads.emit_fare_alerts(
            deliver(*batch), zones_df, alerts_table, str(tmp_path / "progress")
        )
    assert row_multiset(alerts_table.read(), "severity", "pickup_zone") == row_multiset(
        [("outlier", "Old"), ("anomaly", "New")]
    )


def test_late_pickup_merges_sessions_across_month_boundary(
    warehouse, deliver, tmp_path
):
    sessions_table = warehouse.table(GOLD, "spells", Partitioning("spell_start"))
    start = "2024-01-31 23:50"
    end = "2024-02-01 00:20"
    for batch, expected_count in (
        ([make_trip(start), make_trip(end)], 2),
        ([make_trip("2024-02-01 00:05")], 1),
        ([make_trip(None)], 1),
    ):
        reports.maintain_busy_spells(
            deliver(*batch), sessions_table, str(tmp_path / "progress")
        )
        assert sessions_table.read().count() == expected_count
    assert row_multiset(sessions_table.read().drop("last_batch")) == row_multiset(
        [(1, at(start), at(end), 3)]
    )


@pytest.mark.parametrize(
    "report", ["business_performance", "hourly_demand", "busy_spells"]
)
def test_batch_shuffle_volume_does_not_grow_with_history(
    spark, warehouse, deliver, tmp_path, report
):
    seen_trips_table = get_trip_table(warehouse, "seen")
    checkpoint_dir = str(tmp_path / "progress")
    report_args = {
        "business_performance": (
            zones(spark),
            seen_trips_table,
            get_business_performance_table(warehouse),
        ),
        "hourly_demand": (
            zones(spark),
            seen_trips_table,
            warehouse.table(GOLD, "hours", Partitioning("hour_start")),
        ),
        "busy_spells": (warehouse.table(GOLD, "spells", Partitioning("spell_start")),),
    }
    maintain_report = getattr(reports, f"maintain_{report}")
    historical_trips = [
        make_trip(at("2024-01-01") + timedelta(minutes=30 * i)) for i in range(2500)
    ]
    maintain_report(deliver(*historical_trips), *report_args[report], checkpoint_dir)
    with track_shuffled_rows(spark) as shuffle_counts:
        maintain_report(
            deliver(
                make_trip("2024-01-05 12:00", seconds=1), make_trip("2024-02-05 12:01")
            ),
            *report_args[report],
            checkpoint_dir,
        )
    assert 0 < max(shuffle_counts) < 200
