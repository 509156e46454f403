"""Sessionization: a session (spell) is a run of consecutive events at most a given gap apart."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import to_micros, micros_between, time_bucket


def build_partial_sessions(
    events_df: DataFrame, key: str, time: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate events into one partial session per key and time bucket.

    Buckets are ``max_gap`` wide, so all of a key's events in a bucket belong to the same session.
    This aggregates before the shuffle and limits the rows per key to the number of time buckets.
    """
    return (
        events_df.groupBy(key, time_bucket(F.col(time), max_gap).alias("_slot"))
        .agg(
            F.min(time).alias("spell_start"),
            F.max(time).alias("spell_end"),
            F.count("*").alias("record_count"),
        )
        .drop("_slot")
    )


def merge_sessions(sessions_df: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's partial or complete sessions that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(key).orderBy("spell_start", "spell_end")
    max_previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "_breaks",
            micros_between(max_previous_end, F.col("spell_start")) > to_micros(max_gap),
        )
        .withColumn("_spell", F.count_if("_breaks").over(window))
        .groupBy(key, "_spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("record_count").alias("record_count"),
        )
        .drop("_spell")
    )
