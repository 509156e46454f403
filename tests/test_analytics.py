"""Tests for time-bucketed reports on dense trip data, and for approximate aggregates against exact values."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from math import ceil, floor, inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from flagfall.analytics import demand, estimates, queries
from flagfall.plain_sql import get_sql_statement
from flagfall.session import create_local_df
from flagfall.sources.tables import FILE_COLUMNS
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_trips
from tests.samples import (
    ZONES,
    at,
    row_multiset,
    records,
    make_trip,
    write_tables,
    zones,
)


@pytest.mark.parametrize(
    "query",
    [queries.peak_concurrent_trips, queries.vendor_outages, queries.refund_matching],
)
@pytest.mark.parametrize(
    "step",
    [timedelta(milliseconds=1), timedelta(minutes=5)],
    ids=["anywhere", "on slot edges"],
)
def test_time_bucketed_query_matches_reference_sql(spark, tmp_path, query, step):
    rng = Random(1)

    def sample_duration(upper_bound: timedelta) -> timedelta:
        return rng.randrange(upper_bound // step) * step

    trips = [
        make_trip(
            at("2024-03-09 20:00") + sample_duration(timedelta(days=3)),
            vendor=rng.choices([1, 2, 3], [200, 1, 1])[0],
            seconds=sample_duration(
                timedelta(hours=rng.choice([1, 1, 1, 40]))
            ).total_seconds(),
            origin=rng.choice([1, 1, 2]),
            fare=rng.choice([10.0, 10.0, -10.0]),
        )
        for _ in range(1500)
    ]
    data_dir = write_tables(
        tmp_path, {"yellow_taxi_trips": trips, "taxi_zone_lookup": ZONES}
    )
    assert_matches_sql(query(spark, data_dir), get_sql_statement(query), data_dir)


def test_day_exactly_three_stddevs_from_baseline_is_not_an_anomaly(spark):
    weekly_counts = {
        "on the line": [1, 3] * 4 + [5],
        "beyond it": [1, 3] * 4 + [6],
        "no spread": [2] * 8 + [50],
    }
    pickups = [
        (at("2024-01-01") + timedelta(weeks=week), borough)
        for borough, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    daily_df = demand.detect_daily_anomalies(
        create_local_df(
            spark, pickups, "pickup_datetime timestamp_ntz, pickup_borough string"
        )
    )
    assert row_multiset(
        daily_df.filter("pickup_date = '2024-02-26'").drop("pickup_date")
    ) == row_multiset(
        [
            ("on the line", 5, 2.0, 1.0, False),
            ("beyond it", 6, 2.0, 1.0, True),
            ("no spread", 50, 2.0, 0.0, False),
        ]
    )


def test_approx_distinct_trips_is_exact_for_low_cardinality_at_every_rollup_level(
    spark,
):
    trips = generate_edge_case_trips(Random(2), 400)
    keys_by_group = defaultdict(list)
    for row in trips:
        for group in (
            ("month", row.file_year, row.file_month),
            ("year", row.file_year, None),
            ("total", None, None),
        ):
            keys_by_group[group].append((row.vendor, row.pickup))
    assert row_multiset(
        estimates.approx_distinct_trips(records(spark, trips, *FILE_COLUMNS))
    ) == row_multiset(
        (*group, len(keys), len(set(keys))) for group, keys in keys_by_group.items()
    )


def test_approx_distinct_trips_is_accurate_for_high_cardinality_and_ignores_duplicates(
    spark,
):
    trips_df = spark.range(300_000).selectExpr(
        "id % 3 AS vendor_id",
        "timestampadd(SECOND, id DIV 3, TIMESTAMP_NTZ '2024-01-01') AS pickup_datetime",
        "2024 AS file_year",
        "id % 2 + 1 AS file_month",
    )
    baseline_rows = estimates.approx_distinct_trips(trips_df).collect()
    assert [row.approx_trips for row in baseline_rows] == pytest.approx(
        [row.row_count for row in baseline_rows], rel=0.03
    )
    with_duplicates_df = estimates.approx_distinct_trips(
        trips_df.union(trips_df).repartition(5)
    )
    assert row_multiset(
        with_duplicates_df.withColumn("row_count", F.col("row_count") / 2)
    ) == row_multiset(baseline_rows)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark):
    rng = Random(3)
    fares_by_month = {
        at("2024-01-01"): [rng.randrange(-500, 20_000) / 100 for _ in range(20_000)],
        None: [4.5],
    }
    trips = [
        make_trip(month, fare=fare)
        for month in fares_by_month
        for fare in [*fares_by_month[month], None, nan, inf]
    ]
    rows = estimates.approx_fare_quantiles(
        records(spark, trips).repartition(6), zones(spark)
    ).collect()
    assert len(rows) == len(fares_by_month)
    for month, _, count, *quantiles in rows:
        sorted_fares = sorted(fares_by_month[month])
        assert count == len(sorted_fares)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((probability - 0.005) * count), 1)
            max_rank = min(ceil((probability + 0.005) * count), count)
            assert sorted_fares[min_rank - 1] <= estimate <= sorted_fares[max_rank - 1]
