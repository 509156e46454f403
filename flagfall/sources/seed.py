"""Load the zone seed, a manually maintained CSV file of location ID, borough, zone and service zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.sources.tables import ZONE_SCHEMA
from flagfall.warehouse.environment import SILVER, Warehouse, materialize_table

ZONE_LOOKUP = "taxi_zone_lookup"
ZONE_REJECTS = "taxi_zone_lookup_rejects"

# Spark's CSV parser tolerates stray quotes and missing fields, so validate each line's format first.
_ID = r'(?:\d{1,18}|"\d{1,18}")'
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_ZONE_LINE = rf"^{_ID}(?:,{_FIELD}){{3}}\z"
_FOUR_FIELDS = rf"^{_FIELD}(?:,{_FIELD}){{3}}\z"
_ANY_FIELDS = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_HEADER = r'(?i)^"?locationid"?,'

_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").toDF("line_text")


def load_seed(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the silver zone lookup from a CSV file and return the resulting table."""
    return load_seed_lines(warehouse, read_lines(warehouse.spark, path))


def load_seed_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Like `load_seed`, but read the CSV lines from the ``line_text`` column of a DataFrame."""
    return materialize_table(
        quarantine_invalid_lines(warehouse, lines_df), warehouse, SILVER, ZONE_LOOKUP
    )


def quarantine_invalid_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Overwrite the reject table with the invalid lines and return the parsed zones."""
    zones_df, rejects_df = parse_seed(lines_df)
    materialize_table(rejects_df, warehouse, SILVER, ZONE_REJECTS)
    return zones_df


def parse_seed(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into parsed zones and rejected lines, tagging each reject with a ``reason``.

    Empty fields become null and all other text is kept verbatim. Duplicate IDs are preserved.
    """
    line = F.regexp_replace("line_text", r"\r\z", "")
    reason = (
        F.when(line == "", "blank")
        .when(line.rlike(_HEADER), "header")
        .when(line.rlike(_FOUR_FIELDS), "bad_id")
        .when(line.rlike(_ANY_FIELDS), "wrong_field_count")
        .otherwise("bad_quoting")
    )
    is_valid = line.rlike(_ZONE_LINE)
    zones_df = (
        lines_df.filter(is_valid)
        .select(F.from_csv(line, ZONE_SCHEMA, _CSV_OPTIONS).alias("fields"))
        .select("fields.*")
    )
    return zones_df, lines_df.filter(~is_valid).withColumn("reason", reason)
