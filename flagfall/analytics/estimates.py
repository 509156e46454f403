"""Approximate aggregates over raw records. Each scans the input once and shuffles only sketches or counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.text import row_hash
from flagfall.plans.marts import pickup_month
from flagfall.plans.trips import ROUTE_COLUMNS, TRIP_KEY, fare_usd
from flagfall.plans.zones import join_zone
from flagfall.session import checkpoint
from flagfall.sources.fleets import conform_fleets
from flagfall.sources.tables import FILE_COLUMNS


def approx_distinct_trips(records: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Count rows and estimate distinct trips per monthly file, per year and overall.

    A theta sketch retains the smallest 2 ** ``lg_nom_entries`` hashes, so duplicates and row order do not affect
    the estimate. Smaller groups are counted exactly; larger ones have a relative error of about 0.8% by default.
    """
    monthly_sketches = records.groupBy(*FILE_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(row_hash(*TRIP_KEY), lg_nom_entries).alias("sketch"),
    )
    return (
        monthly_sketches.rollup(*FILE_COLUMNS)
        .agg(
            F.lit(["month", "year", "total"])[F.bit_count(F.grouping_id())].alias(
                "level"
            ),
            F.sum("rows").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_nom_entries)).alias(
                "approx_trips"
            ),
        )
        .select("level", *FILE_COLUMNS, "row_count", "approx_trips")
    )


def approx_fare_quantiles(
    records: DataFrame, zones: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate fare quantiles per month and borough, with a relative rank error of at most 1 / ``accuracy``."""
    quantiles = {"p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}
    fares = records.select(pickup_month(), "pickup_location_id", fare_usd()).filter(
        F.col("fare_usd").isNotNull()
    )
    return (
        join_zone(fares, zones)
        .groupBy("report_month", "pickup_borough")
        .agg(
            F.count("*").alias("fare_count"),
            F.percentile_approx(
                F.col("fare_usd").cast("double"), list(quantiles.values()), accuracy
            ).alias("fares"),
        )
        .withColumns(
            {name: F.col("fares")[index] for index, name in enumerate(quantiles)}
        )
        .drop("fares")
    )


def find_frequent_routes(
    fleets: Mapping[str, DataFrame], support_denominator: int = 500
) -> DataFrame:
    """Return routes that make up at least 1 / ``support_denominator`` of the rows with both locations, across all fleets.

    Route cardinality is low relative to the trip count, so partial aggregation before the shuffle is as
    cheap as a sketch. As a result, ``approx_rows`` is exact.
    """
    routes = conform_fleets(fleets).select(*ROUTE_COLUMNS).dropna()
    route_counts = checkpoint(
        routes.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("approx_rows"))
    )
    with_total = route_counts.withColumn(
        "total_rows", route_counts.agg(F.sum("approx_rows")).scalar()
    )
    return with_total.filter(
        F.col("approx_rows") * support_denominator >= F.col("total_rows")
    )
