"""Skew-tolerant deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.text import row_hash

# Approximate row count at which a key is hot. No key outside the top 1,000 can hold over 0.1% of all rows.
_HOT_KEY_ROW_THRESHOLD = 100_000
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.001


def _to_sort_columns(order: Sequence[str | Column]) -> list[Column]:
    return [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ] or [F.lit(True)]


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key, treating nulls as equal. Columns given by name sort ascending, nulls last.

    Spark plans this as a group limit on both sides of the shuffle, so each task shuffles only one
    row per hot key. List the highest-cardinality key column first, as sorts compare that one cheaply.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*_to_sort_columns(order))
    )
    return (
        rows.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def keep_first_by_range(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Like `keep_first`, but the output is range-partitioned and sorted by key, so a write needs no extra shuffle.

    Range partitioning sends all rows of a key to one task, so hot keys are detected eagerly from a sample
    and deduplicated first. The sample affects only the execution plan, never the result.
    """
    key_hash = row_hash(*key)
    sample_counts = (
        rows.select(*key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
    )
    hot_keys = (
        sample_counts.filter(
            F.col("count") >= _HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION
        )
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if hot_keys:
        is_hot = key_hash.isin([row[0] for row in hot_keys])
        rows = rows.filter(~is_hot).unionByName(
            keep_first(rows.filter(is_hot), key, order)
        )
    return keep_first(rows.repartitionByRange(*key), key, order)


def dedup_latest(
    rows: DataFrame, key: Sequence[str], time_column: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest row per key. ``tie_break`` makes the choice deterministic when timestamps are equal."""
    return keep_first(rows, key, [F.desc_nulls_last(time_column), *tie_break])


def mark_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column], flag_column: str
) -> DataFrame:
    """Keep every row, and set ``flag_column`` on the one that `keep_first` would choose.

    Rows are first ranked within their input partition. Only each partition's top row per key is then ranked
    globally, so the other rows of a hot key stay distributed across the cluster. The remaining columns break
    ties, so a retried task sends each row to the same partition as before.
    """
    used_columns = {*key, *(column for column in order if isinstance(column, str))}
    sort_columns = _to_sort_columns(
        [*order, *(name for name in rows.columns if name not in used_columns)]
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*key, "_heat").orderBy(*sort_columns))
        == 1
    )
    global_bucket = -1
    return (
        rows.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(is_first, global_bucket).otherwise(F.col("_heat")))
        .withColumn(flag_column, is_first & (F.col("_heat") == global_bucket))
        .drop("_heat")
    )
