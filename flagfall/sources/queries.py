"""Source jobs that run on the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions import money
from flagfall.operators.joins import union_all
from flagfall.session import create_scratch_dir
from flagfall.sources import records, seed
from flagfall.sources.fleets import FLEETS, read_fleets
from flagfall.sources.tables import FILE_COLUMNS, read_table
from flagfall.warehouse.environment import BRONZE, Warehouse, materialize_table


def load_zone_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone CSV file into a typed silver table, excluding lines that do not match the schema."""
    return seed.load_seed_lines(
        Warehouse.scratch(spark), read_table(spark, data_dir, "zone_csv_lines")
    )


def _summarize_partitions(
    spark: SparkSession, root: str, path_prefix: str, taxi_type: str
) -> DataFrame:
    pickup_column = FLEETS[taxi_type].pickup
    metrics = {
        "row_count": F.count("*"),
        "first_pickup": F.min(pickup_column),
        "last_pickup": F.max(pickup_column),
    }
    partition_path = F.format_string(
        "%syear=%s/month=%s", F.lit(path_prefix), "year", "month"
    )
    return (
        spark.read.schema(f"{pickup_column} timestamp_ntz, year string, month string")
        .parquet(root)
        .groupBy("year", "month")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(
            partition_path.alias("folder"),
            F.lit(taxi_type).alias("taxi_type"),
            *metrics,
        )
    )


def scan_as_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all fleets as one table of VARIANT objects and extract four fields by name."""
    metadata_columns = ["taxi_type", *FILE_COLUMNS]
    variant_df = union_all(
        records.scan_as_variant(
            raw_df.withColumn("taxi_type", F.lit(taxi_type)), keep=metadata_columns
        )
        for taxi_type, raw_df in read_fleets(spark, data_dir).items()
    )
    field_types = {
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "pulocationid": "bigint",
        "fare_amount": "double",
    }
    return materialize_table(
        variant_df, Warehouse.scratch(spark), BRONZE, "trip_objects"
    ).select(
        *metadata_columns,
        F.array_join(records.field_names(F.col("value")), ",").alias("field_names"),
        *[
            F.variant_get("value", f"$.{name}", data_type).alias(name)
            for name, data_type in field_types.items()
        ],
    )


def extract_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven trip fields from each schemaless record and count those that fail to parse."""
    return records.extract_typed(
        read_table(spark, data_dir, "bronze_records").select("record_id", "value")
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze file's field names, casing and types to detect schema drift before it breaks staging."""
    return records.profile_schema_drift(read_table(spark, data_dir, "bronze_records"))


def clean_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both fare-cleaning rules to each distinct raw fare and report its row count."""
    fare = F.col("fare_amount")
    fare_counts_df = (
        read_table(spark, data_dir, "yellow_taxi_trips")
        .groupBy(fare)
        .agg(F.count("*").alias("row_count"))
    )
    return fare_counts_df.select(
        fare,
        money.format_currency(fare).alias("fare_usd"),
        money.clean_fare(fare).alias("clean_fare"),
        "row_count",
    )


def cents_to_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert high-volume for-hire (FHVHV) trip amounts from integer cents to exact decimal dollars."""
    amount_names = ("fare", "tip", "driver_pay")
    return read_table(spark, data_dir, "fhvhv_trips").select(
        "dispatching_base_num",
        "pickup_datetime",
        *[
            money.cents_to_dollars(F.col(f"{name}_cents")).alias(f"{name}_usd")
            for name in amount_names
        ],
        money.cents_to_dollars(F.col("fare_cents"), places=0).alias("fare_whole_usd"),
    )
