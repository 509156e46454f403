"""Ingestion planning for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from flagfall.sources.tables import read_table

PLACEHOLDER_ORIGIN = "https://origin.invalid/trip-data"
