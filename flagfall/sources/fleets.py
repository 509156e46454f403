"""Source definitions for the four fleets with published trip data, and their common schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.money import AMOUNT_TYPE, cents_to_dollars, format_currency
from flagfall.functions.text import ascii_upper
from flagfall.operators.joins import union_all
from flagfall.sources.tables import FILE_COLUMNS, read_table


@dataclass(frozen=True)
class Fleet:
    """A fleet's source table and its fleet-specific column names."""

    table: str
    provider: str
    pickup: str
    dropoff: str


FLEETS = {
    "yellow": Fleet(
        "yellow_taxi_trips", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime"
    ),
    "green": Fleet(
        "green_taxi_trips", "vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime"
    ),
    "fhv": Fleet(
        "fhv_trips", "dispatching_base_num", "pickup_datetime", "dropoff_datetime"
    ),
    "fhvhv": Fleet(
        "fhvhv_trips", "dispatching_base_num", "pickup_datetime", "dropoff_datetime"
    ),
}

# Source-to-warehouse column mapping for the seven yellow taxi fields that the warehouse uses.
TRIP_FIELDS = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
}


def trip_records(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the seven yellow taxi trip fields under their warehouse names, followed by ``extra_columns``."""
    return raw_df.select(
        *[F.col(source).alias(target) for source, target in TRIP_FIELDS.items()],
        *extra_columns,
    )


def read_trip_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return trip_records(
        read_table(spark, data_dir, "yellow_taxi_trips"), *extra_columns
    )


def read_fleets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return each fleet's raw DataFrame, keyed by taxi type."""
    return {
        taxi_type: read_table(spark, data_dir, fleet.table)
        for taxi_type, fleet in FLEETS.items()
    }


def conform_fleets(fleet_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Conform all fleets to a common schema and union them. Spark prunes columns not used downstream."""
    return union_all(
        _conform_fleet(taxi_type, raw_df) for taxi_type, raw_df in fleet_dfs.items()
    )


def _conform_fleet(taxi_type: str, raw_df: DataFrame) -> DataFrame:
    fleet = FLEETS[taxi_type]
    return raw_df.select(
        F.lit(taxi_type).alias("taxi_type"),
        normalize_provider_code(raw_df, fleet.provider).alias("provider"),
        F.col(fleet.pickup).alias("pickup_datetime"),
        F.col(fleet.dropoff).alias("dropoff_datetime"),
        F.col("pulocationid").alias("pickup_location_id"),
        F.col("dolocationid").alias("dropoff_location_id"),
        _fare_usd(raw_df).alias("fare_usd"),
        *FILE_COLUMNS,
    )


def normalize_provider_code(raw_df: DataFrame, column: str) -> Column:
    """Cast a numeric vendor ID to string, or trim and uppercase a manually entered base code."""
    if dict(raw_df.dtypes)[column] != "string":
        return F.col(column).cast("string")
    return ascii_upper(F.nullif(F.trim(column), F.lit("")))


def _fare_usd(raw_df: DataFrame) -> Column:
    if "fare_amount" in raw_df.columns:
        return format_currency(F.col("fare_amount"))
    if "fare_cents" in raw_df.columns:
        return cents_to_dollars(F.col("fare_cents"))
    return F.lit(None).cast(AMOUNT_TYPE)
