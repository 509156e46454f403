"""Helpers for inspecting a table and diffing two versions of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("row_count"))


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a file year or release time."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def count_row_occurrences(df: DataFrame, count_column: str = "rows_cnt") -> DataFrame:
    """Count the occurrences of each distinct row, treating nulls as equal."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_column))


def preview(df: DataFrame, limit: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return up to ``limit`` rows with the total row count in ``table_rows``. ``order_by`` makes them deterministic."""
    preview_df = (df.orderBy(*order_by) if order_by else df).limit(limit)
    return preview_df.withColumn("table_rows", row_count(df).scalar())


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key that was 'added', 'removed' or 'changed' in any of ``columns``.

    ``changed_columns`` lists the differing columns of a changed key. The structs ``old`` and ``new``
    hold each side's values. The key must be unique and non-null on both sides.
    """
    joined_df = old_df.select(key, F.struct(*columns).alias("old")).join(
        new_df.select(key, F.struct(*columns).alias("new")), key, "full"
    )
    changed_names = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in columns
    ]
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_columns = F.when(change_type == "changed", F.concat_ws(",", *changed_names))
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        key,
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
        "old",
        "new",
    )
