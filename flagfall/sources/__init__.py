"""Readers and storage layouts for raw data: Parquet files, schemaless records and the zone CSV file."""
