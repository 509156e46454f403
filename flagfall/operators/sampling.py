"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import floor_div
from flagfall.operators.joins import join_null_safe
from flagfall.session import materialize


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    hash_column: str,
    one_in: int,
    prefix_length: int = 3,
) -> DataFrame:
    """Sample the ceiling(n / ``one_in``) rows with the lowest hash from each stratum of n rows.

    ``hash_column`` must hold a unique hexadecimal hash. The added ``sample_weight`` column is the
    number of input rows that each sampled row represents.

    To avoid sorting a whole stratum in one task, its rows are split into 16 ** ``prefix_length``
    buckets by hash prefix. The bucket counts determine which buckets contribute to the sample and
    their rank offsets. Only those buckets are ranked, each independently. ``df`` is scanned twice,
    so it should be materialized.
    """
    bucketed_df = df.withColumn("_range", F.substring(hash_column, 1, prefix_length))
    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    quota = floor_div(stratum_size + (one_in - 1), one_in)
    offset = F.sum("count").over(stratum_window.orderBy("_range")) - F.col("count")
    selected_buckets_df = materialize(
        bucketed_df.groupBy(*strata, "_range")
        .count()
        .select(
            *strata,
            "_range",
            (quota - offset).alias("_places"),
            (stratum_size / quota).alias("sample_weight"),
        )
        .filter(F.col("_places") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy(*strata, "_range").orderBy(hash_column)
    )
    return (
        join_null_safe(bucketed_df, selected_buckets_df, [*strata, "_range"])
        .withColumn("_rank", rank)
        .filter(F.col("_rank") <= F.col("_places"))
        .select(*df.columns, "sample_weight")
    )
