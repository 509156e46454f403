"""Development utilities for sampling production data and diffing dev against prod."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall import files
from flagfall.operators.inspection import diff_tables
from flagfall.operators.sampling import stratified_sample
from flagfall.plans.layout import get_enriched_table
from flagfall.plans.marts import pickup_month
from flagfall.session import checkpoint
from flagfall.warehouse.environment import Warehouse

# Staging columns that are not determined by the trip key, in alphabetical order.
COMPARED_COLUMNS = (
    "dropoff_datetime",
    "dropoff_location_id",
    "fare_usd",
    "pickup_location_id",
    "tip_amount",
)


def copy_sample_to_dev(prod: Warehouse, dev: Warehouse, one_in: int = 100) -> DataFrame:
    """Overwrite the dev enriched table with a deterministic sample of prod, stratified by month and borough.

    Returns the sampled trips with their ``report_month`` and ``sample_weight``.
    """
    source = get_enriched_table(prod)
    target = get_enriched_table(dev)
    if files.is_same_path(prod.spark, source.path, target.path):
        raise ValueError(f"cannot replace {source.path} with a sample of itself")
    enriched_df = source.read()
    strata = ["report_month", "pickup_borough"]
    sample_df = checkpoint(
        stratified_sample(
            enriched_df.select("*", pickup_month()), strata, "trip_id", one_in
        )
    )
    target.replace(sample_df.select(*enriched_df.columns))
    return sample_df


def diff_staging_tables(prod_df: DataFrame, dev_df: DataFrame) -> DataFrame:
    """Return the staged trips added, removed or changed in dev, with their prod and dev fares."""
    return diff_tables(prod_df, dev_df, "trip_id", COMPARED_COLUMNS).select(
        "trip_id",
        "change",
        "changed_columns",
        F.col("old.fare_usd").alias("prod_fare"),
        F.col("new.fare_usd").alias("dev_fare"),
    )
