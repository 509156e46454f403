"""Roll back the load of a bad monthly file from the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.joins import semi_join
from flagfall.plans import layout
from flagfall.plans.build import UserMart, build_marts
from flagfall.plans.development import COMPARED_COLUMNS
from flagfall.plans.enrichment import int_taxi_enriched
from flagfall.plans.staging import (
    staging_violations,
    get_withdrawn_files_table,
    exclude_withdrawn_files,
)
from flagfall.plans.trips import TRIP_KEY, stg_taxi_trips, trip_id
from flagfall.quality.checks import raise_on_failures
from flagfall.session import create_local_df, materialize
from flagfall.sources.fleets import trip_records
from flagfall.sources.tables import FILE_COLUMNS
from flagfall.warehouse.environment import Warehouse
from flagfall.warehouse.upsert import KeyLookup, upsert


def withdraw_file(
    warehouse: Warehouse,
    raw: DataFrame,
    year: int,
    month: int,
    user_marts: Sequence[UserMart] = (),
) -> DataFrame:
    """Restage the file's trips from the other files in ``raw``, delete those not found, and refresh the marts.

    The file stays in bronze, but later loads exclude it. Only the data files containing an affected trip
    are rewritten, and trip-level marts rewrite only the corresponding partitions. The operation is idempotent,
    even after an interrupted run.

    Returns each affected trip with its fare and tip before and after, and its ``outcome``: 'removed' if
    no other file has it, 'replaced' if deduplication now selects a record with different values, or else 'kept'.
    """
    staging = layout.get_staging_table(warehouse).settle()
    enriched = layout.get_enriched_table(warehouse)
    history = layout.get_zone_history_table(warehouse).read()
    file_rows = raw.filter(
        (F.col("file_year") == year) & (F.col("file_month") == month)
    )
    keys = materialize(trip_records(file_rows).select(*TRIP_KEY).distinct())
    affected = keys.select(trip_id(), "pickup_datetime")

    withdrawn_file = create_local_df(
        warehouse.spark, [(year, month)], "file_year int, file_month int"
    )
    upsert(get_withdrawn_files_table(staging), withdrawn_file, FILE_COLUMNS)
    remaining_records = trip_records(exclude_withdrawn_files(staging, raw))
    restaged = materialize(
        stg_taxi_trips(semi_join(remaining_records, keys, keys.count()))
    )
    outcomes = materialize(
        _classify_withdrawal_outcomes(
            affected, KeyLookup(staging, affected, ["trip_id"]).stored_rows(), restaged
        )
    )

    upsert(staging, restaged, ["trip_id"], deleting=affected)
    raise_on_failures(staging_violations(staging))
    upsert(
        enriched,
        int_taxi_enriched(restaged, history),
        ["trip_id"],
        "ignore",
        deleting=affected,
    )
    build_marts(warehouse, user_marts, only_changed=True)
    return outcomes


def _classify_withdrawal_outcomes(
    affected: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    for name, trips in (("before", before), ("after", after)):
        affected = affected.join(
            trips.select("trip_id", F.struct(*COMPARED_COLUMNS).alias(name)),
            "trip_id",
            "left",
        )
    is_unchanged = F.col("before").eqNullSafe(F.col("after"))
    return affected.select(
        "trip_id",
        F.when(F.isnull("after"), "removed")
        .when(is_unchanged, "kept")
        .otherwise("replaced")
        .alias("outcome"),
        F.col("before.fare_usd").alias("fare_before"),
        F.col("after.fare_usd").alias("fare_after"),
        F.col("before.tip_amount").alias("tip_before"),
        F.col("after.tip_amount").alias("tip_after"),
    )
