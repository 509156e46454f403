"""Stage valid trips and quarantine all other raw rows with their rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_money
from flagfall.functions.clock import month_index, month_index_of
from flagfall.operators.dedup import mark_first
from flagfall.plans.layout import get_staging_table
from flagfall.plans.staging import exclude_withdrawn_files
from flagfall.plans.trips import (
    TIE_BREAK_COLUMNS,
    fare_usd,
    staging_columns,
    order_key_columns,
)
from flagfall.session import run_in_parallel, materialize
from flagfall.sources.fleets import TRIP_FIELDS, trip_records
from flagfall.sources.tables import FILE_COLUMNS
from flagfall.warehouse.environment import SILVER, Warehouse

QUARANTINE = "stg_trips_quarantine"
ACCEPTED = "accepted"


def classify_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each raw row: the first validation rule it fails, otherwise 'accepted' or 'duplicate'."""
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    fare = fare_usd()
    rejection_reason = (
        F.when(pickup.isNull(), "no_pickup")
        .when(
            month_index_of(pickup)
            > month_index(F.col("file_year"), F.col("file_month")),
            "future_pickup",
        )
        .when(dropoff.isNull() | (dropoff < pickup), "bad_duration")
        .when(fare.isNull() | (fare < 0), "bad_fare")
    )
    records_df = raw_df.withColumnsRenamed(TRIP_FIELDS).withColumn(
        "outcome", rejection_reason
    )
    # Include the outcome in the key so that valid rows are deduplicated only against other valid rows.
    ranked_df = mark_first(
        records_df,
        [*order_key_columns(), "outcome"],
        [*TIE_BREAK_COLUMNS, *FILE_COLUMNS],
        "_counts",
    )
    dedup_outcome = F.when(F.col("_counts"), ACCEPTED).otherwise("duplicate")
    return (
        ranked_df.withColumn("outcome", F.coalesce("outcome", dedup_outcome))
        .drop("_counts")
        .toDF(*raw_df.columns, "outcome")
    )


def stage_with_quarantine(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite staging with the accepted rows and the quarantine table with the rejected rows.

    Returns the row count and total fare per monthly file and outcome.
    """
    classified_df = materialize(
        classify_raw_rows(exclude_withdrawn_files(get_staging_table(warehouse), raw_df))
    )
    is_accepted = F.col("outcome") == ACCEPTED
    df_by_table = {
        get_staging_table(warehouse): staging_columns(
            trip_records(classified_df.filter(is_accepted))
        ),
        warehouse.table(SILVER, QUARANTINE): classified_df.filter(~is_accepted),
    }
    run_in_parallel(
        warehouse.spark, lambda table: table.replace(df_by_table[table]), df_by_table
    )
    return classified_df.groupBy(*FILE_COLUMNS, "outcome").agg(
        F.count("*").alias("row_count"), sum_money(fare_usd()).alias("total_fare")
    )
