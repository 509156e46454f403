"""Exact per-group quantiles computed from a histogram."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``value_count`` and the named ``percentiles`` of ``column`` for each group.

    Uses the nearest-rank method: the value at position ceiling(n * percent / 100), with nulls ignored
    and no interpolation. Rows are counted per distinct value before the shuffle, so the cost of a group
    scales with its cardinality rather than its row count. This suits discrete values, such as cents or
    seconds. ``extra_aggs`` are evaluated over that histogram, whose counts are in ``frequency``.
    ``weight`` names an optional column of frequency weights.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    histogram_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_by, column)
        .agg(frequency.alias("frequency"))
    )
    window = Window.partitionBy(*group_by).orderBy(column)
    cumulative_count = F.sum("frequency").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("frequency").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("_reached") * 100 >= F.col("_total") * percent, F.col(column))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        histogram_df.withColumns({"_reached": cumulative_count, "_total": total_count})
        .groupBy(*group_by)
        .agg(F.sum("frequency").alias("value_count"), *percentile_aggs, *extra_aggs)
    )
