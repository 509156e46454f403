"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.money import TOTAL_TYPE


def count_flagged(flag: Column) -> Column:
    """Count the rows where ``flag`` is true, ignoring false and null."""
    return F.count_if(flag)


def sum_counts(count: Column, condition: Column | None = None) -> Column:
    """Sum pre-aggregated counts, optionally filtered by ``condition``. Return 0 if no rows match."""
    return F.coalesce(
        F.sum(count if condition is None else F.when(condition, count)), F.lit(0)
    )


def sum_money(amount: Column) -> Column:
    """Sum amounts exactly, using a fixed decimal type that does not widen on re-aggregation."""
    return F.sum(amount).cast(TOTAL_TYPE)


def revenue_per_trip(fare: Column) -> Column:
    """Return revenue per trip, rounded to cents. Unlike ``avg``, the denominator includes trips with a null fare."""
    return F.round(F.sum(fare) / F.count("*"), 2).cast("decimal(27,2)")
