"""Shuffle and write volume tests for loads. These volumes determine disk usage at scale."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flagfall.operators import joins
from flagfall.operators.dedup import keep_first_by_range
from flagfall.plans import layout, queries, staging
from flagfall.plans.build import build_medallion
from flagfall.plans.trips import stg_taxi_trips
from flagfall.plans.withdrawal import withdraw_file
from flagfall.session import create_local_df
from flagfall.warehouse import upsert as upserts
from flagfall.warehouse.environment import SILVER
from tests.samples import (
    ZONES,
    at,
    row_multiset,
    list_data_files,
    make_raw_df,
    records,
    track_shuffled_rows,
    make_trip,
    write_tables,
    zones,
)

# From November 2023 to February 2024.
TRIPS = [make_trip(at("2023-11-01") + timedelta(hours=i)) for i in range(2800)]
AS_OF = at("2025-01-01")


def make_staged_df(spark, trips):
    return stg_taxi_trips(records(spark, trips))


def measure_shuffles_per_trip(spark, query, input_dir: Path) -> tuple[float, list]:
    """Run a query on `TRIPS` with the first trip revised, and return the average shuffles per trip and the result rows."""
    revision = (*TRIPS[0]._replace(fare=11.0)[:7], AS_OF)
    tables_path = write_tables(
        input_dir,
        {
            "yellow_taxi_trips": TRIPS,
            "trip_revisions": [revision],
            "taxi_zone_lookup": ZONES,
        },
    )
    with track_shuffled_rows(spark) as shuffle_counts:
        rows = query(spark, tables_path).collect()
    return sum(shuffle_counts) / len(TRIPS), rows


def test_non_broadcast_upsert_does_not_shuffle_unchanged_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upserts, "BROADCAST_KEYS", 0)
    table = layout.get_staging_table(warehouse).replace(make_staged_df(spark, TRIPS))
    revised_trips = [
        row if i % 20 else row._replace(tip=None) for i, row in enumerate(TRIPS)
    ]
    with track_shuffled_rows(spark) as shuffle_counts:
        upserts.upsert(table, make_staged_df(spark, revised_trips[::20]), ["trip_id"])
    assert max(shuffle_counts) < len(TRIPS) / 10
    assert row_multiset(table.read()) == row_multiset(
        make_staged_df(spark, revised_trips)
    )


def test_large_upsert_joins_once_without_shuffling_replaced_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upserts, "BROADCAST_KEYS", 0)
    existing_df = spark.range(40_000).select(
        F.nullif("id", F.lit(0)).alias("key"), F.lit("old").alias("version")
    )
    batch_df = existing_df.filter("key IS NULL OR key % 4 = 0").withColumn(
        "version", F.lit("new")
    )
    table = warehouse.table(SILVER, "versions").replace(existing_df)
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold_key, "-1")
    try:
        with track_shuffled_rows(spark) as shuffle_counts:
            upserts.upsert(table, batch_df, ["key"])
    finally:
        spark.conf.unset(threshold_key)
    # Batch keys are shuffled to build the filter and again for the join, along with the existing keys that pass the filter.
    assert sum(shuffle_counts) < 3.2 * 10_000
    assert row_multiset(table.read()) == row_multiset(
        (i or None, "old" if i % 4 else "new") for i in range(40_000)
    )


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_large_upsert_preserves_rows_and_files_on_filter_false_positives(
    spark, warehouse, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(upserts, "BROADCAST_KEYS", broadcast_keys)
    # A single-word Bloom filter saturates, so every row passes.
    monkeypatch.setattr(joins, "_MAX_FILTER_WORDS", 1)
    table = layout.get_staging_table(warehouse).replace(
        make_staged_df(spark, TRIPS[:100])
    )
    unaffected_files = list_data_files(table.path)
    table.append(make_staged_df(spark, TRIPS[100:]))
    revised_trips = [row._replace(tip=None) for row in TRIPS[200:1300]]
    upserts.upsert(
        table,
        make_staged_df(spark, revised_trips),
        ["trip_id"],
        deleting=make_staged_df(spark, TRIPS[1200:1400]),
    )
    assert unaffected_files < list_data_files(table.path)
    assert row_multiset(table.read()) == row_multiset(
        make_staged_df(spark, [*TRIPS[:200], *revised_trips, *TRIPS[1400:]])
    )


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    table = layout.get_staging_table(warehouse)
    codec_key = "spark.sql.parquet.compression.codec"
    assert (
        list_data_files(table.replace(make_staged_df(spark, TRIPS[:1])).path)
        .pop()
        .endswith(".zstd.parquet")
    )
    spark.conf.set(codec_key, "snappy")
    try:
        assert (
            list_data_files(table.replace(make_staged_df(spark, TRIPS[:1])).path)
            .pop()
            .endswith(".snappy.parquet")
        )
    finally:
        spark.conf.unset(codec_key)


def test_withdraw_file_preserves_unaffected_partitions_and_rebuilds_corrupt_mart(
    spark, warehouse
):
    build_medallion(warehouse, make_raw_df(spark, TRIPS), zones(spark), AS_OF)
    intact_table, corrupt_table = (
        layout.get_model_table(warehouse, name)
        for name in (layout.OUTLIERS, layout.ANOMALIES)
    )
    files_before = list_data_files(intact_table.path)
    # Simulate a truncated metadata file.
    Path(corrupt_table.path, "_table.json").write_text("")
    withdraw_file(warehouse, make_raw_df(spark, TRIPS), 2024, 2)
    assert list_data_files(intact_table.path) == {
        name for name in files_before if not name.startswith("period=202402")
    }
    expected_pickups = row_multiset(
        (row.pickup,) for row in TRIPS if row.file_month != 2
    )
    assert (
        row_multiset(intact_table.read(), "pickup_datetime")
        == row_multiset(corrupt_table.read(), "pickup_datetime")
        == expected_pickups
    )


def test_full_refresh_shuffles_records_once(spark, warehouse):
    with track_shuffled_rows(spark) as shuffle_counts:
        build_medallion(
            warehouse, make_raw_df(spark, TRIPS), zones(spark), AS_OF, full_refresh=True
        )
    assert sum(count >= len(TRIPS) for count in shuffle_counts) == 1
    assert row_multiset(layout.get_staging_table(warehouse).read()) == row_multiset(
        make_staged_df(spark, TRIPS)
    )


def test_hot_keys_are_deduplicated_before_range_shuffle(spark):
    key = F.when(F.col("id") < 100, F.col("id")).when(F.col("id") % 2 == 0, 7)
    skewed_df = spark.range(600_000).withColumn("key", key)
    with track_shuffled_rows(spark) as shuffle_counts:
        deduplicated_rows = row_multiset(
            keep_first_by_range(skewed_df, ["key"], ["id"])
        )
    assert deduplicated_rows == row_multiset(
        [*((i, i) for i in range(100)), (101, None)]
    )
    assert max(shuffle_counts) < 1000


def test_load_with_late_rows_shuffles_new_partitions_once(spark, warehouse):
    table = layout.get_staging_table(warehouse)
    loaded_trips = []
    late_trips = [
        make_trip(TRIPS[0].pickup, seconds=1),
        make_trip(TRIPS[1].pickup, seconds=5000),
        make_trip("2023-11-05 00:30"),
        make_trip(None),
    ]
    for year, extra_trips in ((2023, []), (2024, late_trips)):
        batch = [row for row in TRIPS if row.file_year == year] + extra_trips
        with track_shuffled_rows(spark) as shuffle_counts:
            staging.load_new_files(
                table, records(spark, batch), lambda: records(spark, [])
            )
        loaded_trips += batch
        assert sum(shuffle_counts) < 1.5 * len(batch)
        assert row_multiset(table.read()) == row_multiset(
            make_staged_df(spark, loaded_trips)
        )


def test_append_new_trips_shuffles_once(spark, warehouse):
    table = staging.overwrite_trips(
        layout.get_staging_table(warehouse), records(spark, TRIPS[:10])
    )
    with track_shuffled_rows(spark) as shuffle_counts:
        staging.append_new_trips(table, records(spark, TRIPS))
    assert sum(shuffle_counts) < 1.1 * len(TRIPS)
    assert row_multiset(table.read()) == row_multiset(make_staged_df(spark, TRIPS))


def test_mart_build_and_refresh_shuffles_trips_once(spark, tmp_path):
    shuffles_per_trip, mart_rows = measure_shuffles_per_trip(
        spark, queries.mart_incremental_refresh, tmp_path
    )
    assert (
        shuffles_per_trip < 1.5
        and sum(row.total_revenue for row in mart_rows) == 10 * len(TRIPS) + 1
    )


def test_uniqueness_check_does_not_shuffle_unique_trip_ids(spark):
    ids_df = spark.range(100_000).select(
        F.md5(F.col("id").cast("string")).alias("trip_id")
    )
    with track_shuffled_rows(spark) as shuffle_counts:
        assert staging.STAGING_TESTS["trip_id_unique"](ids_df).collect() == []
    assert sum(shuffle_counts) < 10_000


def test_uniqueness_check_finds_all_duplicates_and_ignores_hash_collisions(spark):
    ids_df = spark.range(300_000).select(
        F.md5(F.col("id").cast("string")).alias("trip_id")
    )
    collision = (
        ids_df.groupBy(F.hash("trip_id"))
        .agg(F.collect_list("trip_id").alias("ids"))
        .filter("size(ids) > 1")
        .first()
    )
    trip_ids = [*collision.ids, None, None, "twice", "twice", *["hot"] * 20_000]
    trips_df = create_local_df(
        spark, [(trip_id,) for trip_id in trip_ids], "trip_id string"
    )
    assert row_multiset(
        staging.STAGING_TESTS["trip_id_unique"](trips_df)
    ) == row_multiset([("twice", 2), ("hot", 20_000)])


def test_initial_build_shuffles_once_and_writes_one_file_per_small_partition(
    spark, warehouse
):
    with track_shuffled_rows(spark) as shuffle_counts:
        build_medallion(warehouse, make_raw_df(spark, TRIPS), zones(spark), AS_OF)
    table = layout.get_staging_table(warehouse)
    assert sum(count >= len(TRIPS) for count in shuffle_counts) == 1
    assert len(list_data_files(table.path)) == 4 and row_multiset(
        table.read()
    ) == row_multiset(make_staged_df(spark, TRIPS))


def test_staging_load_and_revision_upsert_shuffles_trips_once(spark, tmp_path):
    shuffles_per_trip, trips = measure_shuffles_per_trip(
        spark, queries.upsert_trip_revisions, tmp_path
    )
    assert (
        shuffles_per_trip < 1.5
        and sum(row.fare_usd for row in trips) == 10 * len(TRIPS) + 1
    )
