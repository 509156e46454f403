"""Raw input tables. Each is stored in the data directory as a ``{name}.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall import files

FILE_COLUMNS = ("file_year", "file_month")

_FILE_SCHEMA = "file_year int, file_month int"
_LOCATION_SCHEMA = "pulocationid bigint, dolocationid bigint"
_FARE_SCHEMA = "fare_amount double, tip_amount double"
_METER_SCHEMA = "passenger_count int, trip_distance double, payment_type int"
_FOR_HIRE_SCHEMA = f"dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, {_LOCATION_SCHEMA}"

TRIP_FIELDS_SCHEMA = f"vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, {_LOCATION_SCHEMA}, {_FARE_SCHEMA}"
ZONE_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"

SCHEMAS = {
    "yellow_taxi_trips": f"{TRIP_FIELDS_SCHEMA}, {_METER_SCHEMA}, {_FILE_SCHEMA}",
    "green_taxi_trips": (
        "vendorid bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        f"{_LOCATION_SCHEMA}, {_FARE_SCHEMA}, {_METER_SCHEMA}, {_FILE_SCHEMA}"
    ),
    "fhv_trips": f"{_FOR_HIRE_SCHEMA}, {_FILE_SCHEMA}",
    "fhvhv_trips": (
        f"{_FOR_HIRE_SCHEMA}, trip_miles double, fare_cents bigint, tip_cents bigint, driver_pay_cents bigint, {_FILE_SCHEMA}"
    ),
    "trip_revisions": f"{TRIP_FIELDS_SCHEMA}, revised_at timestamp_ntz",
    "bronze_records": "record_id bigint, file_name string, value string",
    "taxi_zone_lookup": ZONE_SCHEMA,
    "zone_releases": f"released_at timestamp_ntz, {ZONE_SCHEMA}",
    "zone_csv_lines": "line_no bigint, line_text string",
    "ingest_runs": "run_id bigint, logical_date timestamp_ntz, year_override string",
    "origin_responses": "file_name string, http_status int, error_text string",
    "landed_files": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return files.join(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
