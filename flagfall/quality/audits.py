"""Audits of the raw trips and of how the load rules affect them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_counts, sum_money
from flagfall.functions.clock import (
    floor_div,
    month_index,
    month_index_of,
    timestamp_ntz_literal,
)
from flagfall.functions.money import TOTAL_TYPE, format_currency
from flagfall.operators.inspection import count_row_occurrences
from flagfall.operators.joins import join_null_safe, union_all
from flagfall.operators.merge import filter_new_rows
from flagfall.plans.marts import pickup_month
from flagfall.plans.trips import (
    ROUTE_COLUMNS,
    TIE_BREAK_COLUMNS,
    TRIP_KEY,
    filter_dated_trips,
    distinct_trips,
    fare_usd,
    order_key_columns,
    trip_id,
)
from flagfall.quality.checks import check_relationship, compute_freshness
from flagfall.quality.profile import stability_index
from flagfall.session import materialize
from flagfall.sources.fleets import FLEETS, conform_fleets
from flagfall.sources.tables import FILE_COLUMNS

# Bucket boundaries, in dollars, for comparing fare distributions between files.
_FARE_BANDS = (0, 5, 10, 15, 20, 30, 50, 100, 200)


def audit_fleet_freshness(
    fleets: Mapping[str, DataFrame], as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Run `compute_freshness` on each fleet's pickup times, including fleets with no rows."""
    reports = union_all(
        compute_freshness(raw, FLEETS[taxi_type].pickup, as_of, max_age).select(
            F.lit(taxi_type).alias("taxi_type"), "*"
        )
        for taxi_type, raw in fleets.items()
    )
    return reports.withColumnRenamed("newest", "newest_pickup")


def find_unmatched_locations(
    fleets: Mapping[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Return each fleet's pickup and dropoff location ids that are missing from the zone lookup."""
    trips = conform_fleets(fleets).withColumnsRenamed(
        dict(zip(ROUTE_COLUMNS, ("pickup", "dropoff"), strict=True))
    )
    location_usage = (
        trips.unpivot(
            ["taxi_type", "pickup_datetime"],
            ["pickup", "dropoff"],
            "side",
            "location_id",
        )
        .groupBy("taxi_type", "side", "location_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    return check_relationship(location_usage, "location_id", zones, "locationid")


def audit_files(fleets: Mapping[str, DataFrame]) -> DataFrame:
    """Count each monthly file's rows, exact duplicates, out-of-month and undated rows, and active days."""
    distinct_rows = union_all(
        count_row_occurrences(raw, "copies").select(
            F.lit(taxi_type).alias("taxi_type"),
            *FILE_COLUMNS,
            F.col(FLEETS[taxi_type].pickup).alias("pickup"),
            "copies",
        )
        for taxi_type, raw in fleets.items()
    )
    copies = F.col("copies")
    months_ahead = month_index_of(F.col("pickup")) - month_index(
        F.col("file_year"), F.col("file_month")
    )
    # A bitmask with one bit per day of the month counts distinct days without another shuffle.
    day_bit = F.when(months_ahead == 0, F.expr("shiftleft(1L, dayofmonth(pickup))"))
    return distinct_rows.groupBy("taxi_type", *FILE_COLUMNS).agg(
        F.sum(copies).alias("row_count"),
        F.sum(copies - 1).alias("repeated_rows"),
        sum_counts(copies, months_ahead < 0).alias("late_rows"),
        sum_counts(copies, months_ahead > 0).alias("future_rows"),
        sum_counts(copies, F.isnull("pickup")).alias("undated_rows"),
        F.coalesce(F.bit_count(F.bit_or(day_bit)), F.lit(0))
        .cast("bigint")
        .alias("active_days"),
    )


def late_rows(records: DataFrame) -> DataFrame:
    """Count the rows that the high-water mark filter accepts and drops, treating each ``file_year`` as one load.

    ``lost_trips`` counts the trips among a year's dropped records that no load accepts.
    """
    year = F.col("file_year")
    pickup = F.col("pickup_datetime")
    high_water = F.col("high_water_mark")
    with_high_water = records.withColumn(
        "high_water_mark", _prior_years_high_water_mark(records)
    )
    is_accepted = high_water.isNull() | F.coalesce(pickup > high_water, F.lit(False))

    dropped_keys = materialize(
        with_high_water.filter(~is_accepted).select(year, *TRIP_KEY).distinct()
    )
    lost_counts = (
        filter_new_rows(dropped_keys, with_high_water.filter(is_accepted), TRIP_KEY)
        .groupBy(year)
        .agg(F.count("*").alias("lost_trips"))
    )
    counts = with_high_water.groupBy(year, high_water).agg(
        F.count_if(is_accepted).alias("admitted_rows"),
        F.count_if(pickup < high_water).alias("late_rows"),
        F.count_if(pickup == high_water).alias("equal_rows"),
        F.count_if(pickup.isNull() & high_water.isNotNull()).alias("undated_rows"),
    )
    return counts.join(lost_counts, "file_year", "left").fillna(0, ["lost_trips"])


def _prior_years_high_water_mark(records: DataFrame) -> Column:
    """Return the latest pickup time of earlier file years, inlining the few values as literals to avoid a join."""
    high_water = F.lit(None).cast("timestamp_ntz")
    running_max = None
    for year, year_max in sorted(
        filter_dated_trips(records)
        .groupBy("file_year")
        .agg(F.max("pickup_datetime"))
        .collect()
    ):
        running_max = year_max if running_max is None else max(running_max, year_max)
        high_water = F.when(
            F.col("file_year") > year, timestamp_ntz_literal(running_max)
        ).otherwise(high_water)
    return high_water


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Return the trip keys with conflicting records, and the fares that deduplication keeps and drops."""
    variants = count_row_occurrences(
        records.select(*TRIP_KEY, *TIE_BREAK_COLUMNS), "copies"
    )
    return (
        _summarize_deduplication(variants, F.sum("copies").alias("record_count"))
        .filter(F.col("dropped_rows") > 0)
        .withColumn("variant_count", F.col("dropped_rows") + 1)
        .select(trip_id(), "record_count", "variant_count", "kept_fare", "dropped_fare")
    )


def compute_revision_impact(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Report added, changed and unchanged trip counts and the revenue change per revision batch and pickup month.

    Each batch is compared with the state of staging after all earlier batches, so a month's revenue
    changes add up to the difference between its revenue before and after all revisions.
    """
    revised_at = F.col("revised_at")
    originals = join_null_safe(
        records, revisions.select(*TRIP_KEY).distinct(), TRIP_KEY, "left_semi"
    )
    versions = distinct_trips(
        originals.unionByName(revisions, allowMissingColumns=True),
        [*TRIP_KEY, "revised_at"],
    )
    staged_values = F.struct(
        "dropoff_datetime", *ROUTE_COLUMNS, fare_usd(), "tip_amount"
    )
    current, previous = F.col("now"), F.col("before")
    return (
        versions.withColumn("now", staged_values)
        .withColumn(
            "before",
            F.lag(current).over(
                Window.partitionBy(*order_key_columns()).orderBy(
                    revised_at.asc_nulls_first()
                )
            ),
        )
        .filter(revised_at.isNotNull())
        .groupBy(revised_at, pickup_month())
        .agg(
            F.count_if(previous.isNull()).alias("added_trips"),
            F.count_if(current != previous).alias("changed_trips"),
            F.count_if(current == previous).alias("unchanged_trips"),
            sum_money(
                F.zeroifnull(current["fare_usd"]) - F.zeroifnull(previous["fare_usd"])
            ).alias("revenue_change"),
        )
    )


def compute_fare_drift(records: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Compute the population stability index (PSI) of each monthly file's fares against the previous month.

    This catches tariff changes, unit changes and broken exports that pass every schema test. By
    convention, a PSI below 0.1 indicates a stable distribution, and one above 0.25 a major shift.
    """
    with_month = records.withColumn(
        "month", month_index(F.col("file_year"), F.col("file_month")) - 1
    )
    month = F.col("month")
    return stability_index(with_month, "month", fare_usd(), _FARE_BANDS).select(
        floor_div(month, 12).cast("int").alias("file_year"),
        (month % 12 + 1).alias("file_month"),
        F.col("value_count").alias("fare_count"),
        "drift",
        F.coalesce(F.col("drift") > threshold, F.lit(False)).alias("has_shifted"),
    )


def reconcile_layers(
    records: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile monthly row counts and revenue across bronze, dropped duplicates, silver and gold.

    Dropped duplicates are derived from the raw records alone, so ``balanced`` is an independent check of the
    stored tables: bronze must equal silver plus dropped, and gold must equal silver.
    """
    zero = F.lit(0).cast(TOTAL_TYPE)
    layer_metrics = [
        _summarize_deduplication(records).select(
            pickup_month(),
            (F.col("dropped_rows") + 1).alias("bronze_rows"),
            F.col("all_fares").alias("bronze_revenue"),
            "dropped_rows",
            F.col("dropped_fare").alias("dropped_revenue"),
        ),
        silver.select(
            pickup_month(),
            F.lit(1).alias("silver_trips"),
            F.col("fare_usd").alias("silver_revenue"),
        ),
        gold.selectExpr(
            "report_month", "total_trips AS gold_trips", "total_revenue AS gold_revenue"
        ),
    ]
    all_metrics = union_all(layer_metrics, allow_missing_columns=True)
    totals = [
        (
            F.coalesce(sum_money(F.col(name)), zero)
            if name.endswith("_revenue")
            else sum_counts(F.col(name))
        ).alias(name)
        for name in all_metrics.columns[1:]
    ]
    is_balanced = F.expr(
        "bronze_rows = silver_trips + dropped_rows AND bronze_revenue = silver_revenue + dropped_revenue"
        " AND gold_trips = silver_trips AND gold_revenue = silver_revenue"
    )
    return (
        all_metrics.groupBy("report_month")
        .agg(*totals)
        .withColumn("balanced", is_balanced)
    )


def _summarize_deduplication(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the retained record's fare, and the count and total fare of dropped duplicates, per trip key."""
    sort_key = F.struct(
        *[
            field
            for name in TIE_BREAK_COLUMNS
            for field in (F.isnull(name), F.col(name))
        ]
    )
    kept_fare = F.col("kept_fare")
    has_dropped_fares = F.col("priced_rows") > kept_fare.isNotNull().cast("int")
    return (
        records.groupBy(*order_key_columns())
        .agg(
            format_currency(F.min(sort_key)["fare_amount"]).alias("kept_fare"),
            (F.count("*") - 1).alias("dropped_rows"),
            F.count(fare_usd()).alias("priced_rows"),
            sum_money(fare_usd()).alias("all_fares"),
            *extra_aggs,
        )
        .withColumn(
            "dropped_fare",
            F.when(
                has_dropped_fares, F.col("all_fares") - F.zeroifnull(kept_fare)
            ).cast(TOTAL_TYPE),
        )
    )
