"""Streaming jobs that update report tables incrementally and correct them for late-arriving rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import count_flagged, sum_money
from flagfall.functions.clock import MINUTE, hour_start
from flagfall.functions.money import ANOMALY_FARE, is_above
from flagfall.operators.joins import semi_join
from flagfall.operators.spells import merge_sessions, build_partial_sessions
from flagfall.plans.enrichment import enrich_from_lookup
from flagfall.plans.marts import fct_business_performance
from flagfall.plans.refresh import refresh_months
from flagfall.plans.trips import (
    TIE_BREAK_COLUMNS,
    TRIP_KEY,
    filter_dated_trips,
    fare_usd,
    staging_columns,
    order_key_columns,
)
from flagfall.plans.zones import join_zone
from flagfall.session import cached
from flagfall.sources.fleets import trip_records
from flagfall.streaming.runner import process_available_batches
from flagfall.warehouse.table import Table
from flagfall.warehouse.upsert import KeyLookup, append_if_absent, upsert, upsert_min_by


def maintain_business_performance(
    raw_stream: DataFrame, zones: DataFrame, seen: Table, mart: Table, checkpoint: str
) -> None:
    """Update the business performance mart incrementally so that it matches a full rebuild.

    ``seen``, partitioned by pickup time, holds the deduplicated record for each trip. Each batch looks up
    only its own keys there. Months with inserted or updated records are then re-aggregated, which
    shuffles only partial aggregates, not individual rows.
    """

    def aggregate_performance(deduplicated_df: DataFrame) -> DataFrame:
        return fct_business_performance(
            enrich_from_lookup(staging_columns(deduplicated_df), zones)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_min_by(seen, batch_df, order_key_columns(), TIE_BREAK_COLUMNS)
        processed_versions = (
            mart.notes().get("seen", {}) if mart.settle().exists() else {}
        )
        refresh_months(
            mart, seen, seen.changed_since(processed_versions), aggregate_performance
        )
        mart.note(seen=seen.stamps())

    process_available_batches(trip_records(raw_stream), checkpoint, process_batch)


def maintain_hourly_demand(
    raw_stream: DataFrame,
    zones: DataFrame,
    seen: Table,
    demand_table: Table,
    checkpoint: str,
) -> None:
    """Maintain distinct trip counts per clock hour and pickup zone.

    ``seen``, partitioned by pickup time, holds the deduplicated pickups. Each batch inserts its new pickups
    and recounts only the hours and zones it contains, so replays are idempotent.
    """
    group_keys = ("hour_start", "pickup_borough", "pickup_zone")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        enriched_df = join_zone(batch_df, zones).withColumn(
            "hour_start", hour_start(F.col("pickup_datetime"))
        )
        with cached(
            enriched_df.select(*TRIP_KEY, *group_keys).distinct()
        ) as pickups_df:
            affected_df = KeyLookup(
                append_if_absent(seen, pickups_df), pickups_df, group_keys
            ).stored_rows()
            upsert(
                demand_table,
                affected_df.groupBy(*group_keys).agg(F.count("*").alias("trip_count")),
                group_keys,
            )

    process_available_batches(
        filter_dated_trips(trip_records(raw_stream)).select(
            *TRIP_KEY, "pickup_location_id"
        ),
        checkpoint,
        process_batch,
    )


def maintain_sliding_revenue(
    raw_stream: DataFrame,
    zones: DataFrame,
    revenue_table: Table,
    checkpoint: str,
    days: int = 7,
) -> None:
    """Maintain raw record counts, revenue and anomaly counts per borough over sliding windows.

    A window starts every midnight and spans ``days`` days. The state store holds one row per day and
    borough, so it stays small without a watermark. Windows are rolled up from these daily totals to
    avoid copying each raw row into every window that contains it.
    """
    daily_totals_stream = (
        join_zone(filter_dated_trips(trip_records(raw_stream)), zones)
        .groupBy(F.to_date("pickup_datetime").alias("day"), "pickup_borough")
        .agg(
            F.count("*").alias("records"),
            F.sum(fare_usd()).alias("revenue"),
            count_flagged(is_above(fare_usd(), ANOMALY_FARE)).alias("anomalies"),
        )
    )

    def process_batch(daily_totals_df: DataFrame, _: int) -> None:
        window_start = F.col("first_day")
        revenue_table.replace(
            daily_totals_df.withColumn(
                "first_day",
                F.explode(
                    F.array(*[F.date_sub("day", offset) for offset in range(days)])
                ),
            )
            .groupBy(
                window_start.cast("timestamp_ntz").alias("window_start"),
                F.date_add(window_start, days)
                .cast("timestamp_ntz")
                .alias("window_end"),
                "pickup_borough",
            )
            .agg(
                F.sum("records").alias("record_count"),
                sum_money(F.col("revenue")).alias("total_revenue"),
                F.sum("anomalies").alias("total_anomalies"),
            )
        )

    process_available_batches(
        daily_totals_stream, checkpoint, process_batch, output_mode="complete"
    )


def maintain_busy_spells(
    raw_stream: DataFrame,
    sessions_table: Table,
    checkpoint: str,
    gap: timedelta = 15 * MINUTE,
) -> None:
    """Maintain pickup sessions per location in a table partitioned by ``spell_start``."""
    pickups_stream = (
        trip_records(raw_stream)
        .select("pickup_location_id", "pickup_datetime")
        .dropna()
    )
    process_available_batches(
        pickups_stream,
        checkpoint,
        lambda batch_df, batch_id: merge_into_sessions(
            sessions_table, batch_df, batch_id, gap
        ),
    )


def merge_into_sessions(
    sessions_table: Table, pickups_df: DataFrame, batch_id: int, gap: timedelta
) -> None:
    """Merge a batch of pickups into the stored sessions. A late pickup can merge two sessions into one.

    Counts are additive, so the batch ID is committed atomically with the rows to avoid applying a batch twice.
    The same commit records the range of periods covered by each partition's session merge bounds (``reach``),
    which later batches use for partition pruning.
    """
    progress = (
        sessions_table.notes()
        if sessions_table.settle().exists()
        else {"batch": None, "reach": {}}
    )
    if progress["batch"] == batch_id:
        return
    partitioning = sessions_table.partitioning
    reach = progress["reach"]
    with cached(
        build_partial_sessions(pickups_df, "pickup_location_id", "pickup_datetime", gap)
    ) as partial_sessions_df:
        candidates_df = (
            _find_candidate_sessions(partial_sessions_df, sessions_table, reach, gap)
            if reach
            else partial_sessions_df.limit(0)
        )
        with cached(candidates_df), cached(
            merge_sessions(
                candidates_df.unionByName(partial_sessions_df),
                "pickup_location_id",
                gap,
            )
        ) as merged_df:
            first_period, last_period = map(
                partitioning.period, _session_merge_bounds(gap)
            )
            for period, *bounds in (
                merged_df.groupBy(partitioning.period())
                .agg(F.min(first_period), F.max(last_period))
                .collect()
            ):
                bounds += reach.get(str(period), [])
                reach[str(period)] = [min(bounds), max(bounds)]
            notes = {"batch": batch_id, "reach": reach}
            upsert(
                sessions_table,
                merged_df,
                ["pickup_location_id", "spell_start"],
                deleting=candidates_df,
                notes=notes,
            )


def _session_merge_bounds(gap: timedelta) -> tuple[Column, Column]:
    """Return the earliest and latest pickup times that would merge into a session."""
    return F.col("spell_start") - F.lit(gap), F.col("spell_end") + F.lit(gap)


def _find_candidate_sessions(
    partial_sessions_df: DataFrame,
    sessions_table: Table,
    reach: dict[str, list[int]],
    gap: timedelta,
) -> DataFrame:
    """Return stored sessions whose merge bounds overlap a day with a partial session at the same location.

    Other stored sessions are not shuffled.
    """
    location_days_df = partial_sessions_df.select(
        "pickup_location_id",
        F.explode(F.array("spell_start", "spell_end")).alias("day"),
    )
    location_days_df = location_days_df.withColumn("day", F.to_date("day")).distinct()
    key_counts_by_period = dict(
        location_days_df.groupBy(sessions_table.partitioning.period(F.col("day")))
        .count()
        .collect()
    )
    periods = [
        int(period)
        for period, (first, last) in reach.items()
        if any(first <= batch_period <= last for batch_period in key_counts_by_period)
    ]
    session_days_df = sessions_table.read(periods).withColumn(
        "day", F.explode(F.sequence(*map(F.to_date, _session_merge_bounds(gap))))
    )
    return (
        semi_join(session_days_df, location_days_df, sum(key_counts_by_period.values()))
        .drop("day")
        .distinct()
    )
