"""Streaming loads into bronze, staging and deduplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.money import ANOMALY_FARE, OUTLIER_FARE
from flagfall.plans.staging import (
    load_incrementally,
    load_new_files,
    exclude_withdrawn_files,
)
from flagfall.plans.trips import TIE_BREAK_COLUMNS, fare_usd, trip_id
from flagfall.plans.zones import join_zone
from flagfall.session import cached
from flagfall.sources.bronze import YELLOW_FILES, scan_bronze, scan_files
from flagfall.sources.fleets import trip_records
from flagfall.sources.layouts import list_files
from flagfall.sources.records import parse_records
from flagfall.streaming.runner import (
    process_available_batches,
    file_reader,
    write_batch,
)
from flagfall.warehouse.table import Table
from flagfall.warehouse.upsert import append_if_absent

ALERT_KEY = ("trip_id", "pickup_location_id", "fare_usd")


def stream_staging(
    raw_df: DataFrame, staging_table: Table, checkpoint_dir: str
) -> None:
    """Incrementally load each micro-batch of raw trips into staging using the high-water mark filter.

    Unlike the other streaming jobs, the result depends on how files are grouped into micro-batches.
    """
    records_df = trip_records(exclude_withdrawn_files(staging_table, raw_df))
    process_available_batches(
        records_df,
        checkpoint_dir,
        lambda batch_df, _: load_incrementally(staging_table, batch_df),
    )


def stage_landed_files(
    bronze_root: str,
    staging_table: Table,
    checkpoint_dir: str,
    keep_late_rows: bool = False,
) -> None:
    """Like `stream_staging`, but load the yellow taxi files under ``bronze_root``, tolerating schema drift.

    The stream contains only file paths. Set ``keep_late_rows`` to bypass the high-water mark filter.
    """
    spark = staging_table.spark

    def get_eligible_records(raw_df: DataFrame) -> DataFrame:
        return trip_records(exclude_withdrawn_files(staging_table, raw_df))

    def process_batch(files_df: DataFrame, _: int) -> None:
        records_df = get_eligible_records(scan_files(files_df, bronze_root))
        if keep_late_rows:
            load_new_files(
                staging_table,
                records_df,
                lambda: get_eligible_records(scan_bronze(spark, bronze_root)),
            )
        else:
            load_incrementally(staging_table, records_df)

    process_available_batches(
        list_files(file_reader(spark), bronze_root, YELLOW_FILES),
        checkpoint_dir,
        process_batch,
    )


def append_bronze_records(
    records_df: DataFrame, bronze_path: str, rejects_path: str, checkpoint_dir: str
) -> None:
    """Append valid JSON objects to the bronze table and all other records to the reject table.

    Each micro-batch writes to its own directory in both tables, so replays are idempotent; see `write_batch`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = parse_records(batch_df).select(
            *batch_df.columns, F.col("fields").isNotNull().alias("readable")
        )
        with cached(flagged_df):
            for path, condition in (
                (bronze_path, F.col("readable")),
                (rejects_path, ~F.col("readable")),
            ):
                write_batch(
                    flagged_df.filter(condition).drop("readable"),
                    path,
                    f"batch={batch_id}",
                )

    process_available_batches(records_df, checkpoint_dir, process_batch)


def deduplicate_records(
    raw_df: DataFrame, output_table: Table, checkpoint_dir: str
) -> None:
    """Append the first occurrence of each distinct trip record, dropping duplicates however late they arrive."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_if_absent(
            output_table,
            batch_df.distinct().select(
                trip_id(), "pickup_datetime", *TIE_BREAK_COLUMNS
            ),
        )

    process_available_batches(trip_records(raw_df), checkpoint_dir, process_batch)


def emit_fare_alerts(
    raw_df: DataFrame, zones_df: DataFrame, alerts_table: Table, checkpoint_dir: str
) -> None:
    """Append one alert per outlier or anomalous fare, in the micro-batch where it first appears.

    Alerts keep the zone names in effect when they were emitted. Renaming a zone does not trigger a new alert.
    """
    fare = F.col("fare_usd")
    severity = F.when(fare > ANOMALY_FARE, "anomaly").otherwise("outlier")
    high_fares_df = (
        trip_records(raw_df)
        .filter(F.col("fare_amount") > OUTLIER_FARE)
        .select(trip_id(), "pickup_location_id", fare_usd(), "pickup_datetime")
        .filter(fare > OUTLIER_FARE)
        .select(*ALERT_KEY, severity.alias("severity"), "pickup_datetime")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_if_absent(
            alerts_table, join_zone(batch_df.distinct(), zones_df), ALERT_KEY
        )

    process_available_batches(high_fares_df, checkpoint_dir, process_batch)
