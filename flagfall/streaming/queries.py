"""Streaming queries over the input tables in a data directory.

Each query processes all available files in a new scratch warehouse and returns the stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.plans.inputs import read_zones
from flagfall.plans.layout import get_business_performance_table, get_trip_table
from flagfall.session import create_scratch_dir
from flagfall.sources.tables import SCHEMAS, table_path
from flagfall.streaming import loads, reports
from flagfall.streaming.runner import stream_files
from flagfall.warehouse.environment import GOLD, Warehouse
from flagfall.warehouse.table import Partitioning

# Cap micro-batches at 1 TiB to limit the work lost if a query is interrupted while processing a backlog.
BYTES_PER_BATCH = 1 << 40


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str = "yellow_taxi_trips"
) -> DataFrame:
    # The braces make the path a glob, so the file source accepts a single file as well as a directory.
    return stream_files(
        spark,
        table_path(data_dir, f"{{{table_name}}}"),
        SCHEMAS[table_name],
        bytes_per_batch=BYTES_PER_BATCH,
    )


def _new_checkpoint(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all fleets' records to bronze, quarantine malformed ones, and return both counts per file."""
    bronze_path = create_scratch_dir(spark, "bronze")
    rejects_path = create_scratch_dir(spark, "rejects")
    loads.append_bronze_records(
        _read_table_stream(spark, data_dir, "bronze_records"),
        bronze_path,
        rejects_path,
        _new_checkpoint(spark),
    )

    def read_with_load_status(path: str) -> DataFrame:
        return (
            spark.read.schema(SCHEMAS["bronze_records"])
            .parquet(path)
            .withColumn("loaded", F.lit(path == bronze_path))
        )

    return (
        read_with_load_status(bronze_path)
        .unionByName(read_with_load_status(rejects_path))
        .groupBy("file_name")
        .agg(
            F.count_if("loaded").alias("loaded_records"),
            F.count_if(~F.col("loaded")).alias("rejected_records"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trip records, regardless of how often or how late duplicates arrive."""
    output_table = get_trip_table(Warehouse.scratch(spark), "distinct_trip_records")
    loads.deduplicate_records(
        _read_table_stream(spark, data_dir), output_table, _new_checkpoint(spark)
    )
    return output_table.read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per outlier or anomalous fare, enriched with its pickup zone."""
    alerts_table = get_trip_table(Warehouse.scratch(spark), "fare_alerts", GOLD)
    loads.emit_fare_alerts(
        _read_table_stream(spark, data_dir),
        read_zones(spark, data_dir),
        alerts_table,
        _new_checkpoint(spark),
    )
    return alerts_table.read()


def stream_business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business performance mart incrementally, handling late and duplicate rows."""
    warehouse = Warehouse.scratch(spark)
    seen = get_trip_table(warehouse, "seen_trip_records")
    mart = get_business_performance_table(warehouse)
    reports.maintain_business_performance(
        _read_table_stream(spark, data_dir),
        read_zones(spark, data_dir),
        seen,
        mart,
        _new_checkpoint(spark),
    )
    return mart.read()


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per clock hour and pickup zone."""
    warehouse = Warehouse.scratch(spark)
    seen = get_trip_table(warehouse, "seen_pickups")
    demand_table = warehouse.table(
        GOLD, "hourly_demand", Partitioning("hour_start", warehouse.trip_grain)
    )
    zones = read_zones(spark, data_dir)
    reports.maintain_hourly_demand(
        _read_table_stream(spark, data_dir),
        zones,
        seen,
        demand_table,
        _new_checkpoint(spark),
    )
    return demand_table.read()


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw revenue and anomaly counts per borough over seven-day sliding windows."""
    revenue_table = Warehouse.scratch(spark).table(GOLD, "sliding_revenue")
    zones = read_zones(spark, data_dir)
    reports.maintain_sliding_revenue(
        _read_table_stream(spark, data_dir),
        zones,
        revenue_table,
        _new_checkpoint(spark),
    )
    return revenue_table.read()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the pickups at each location."""
    sessions_table = Warehouse.scratch(spark).table(
        GOLD, "busy_spells", Partitioning("spell_start")
    )
    reports.maintain_busy_spells(
        _read_table_stream(spark, data_dir), sessions_table, _new_checkpoint(spark)
    )
    return sessions_table.read().drop("last_batch")
