"""Strict parsing of JSON variant values and their string form. Invalid input yields null instead of an error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.clock import (
    epoch_micros,
    from_epoch_micros,
    timestamp_ntz_literal,
)

_NUMBER_PATTERN = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"^-?\d+(\.0+)?\z"
_SCIENTIFIC_NOTATION_PATTERN = r"^-?\d+(\.\d+)?[eE][+-]?\d{1,3}\z"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\z"


def json_text(value: Column) -> Column:
    """Cast a variant to string: strings are unquoted, JSON null becomes null, and other values are serialized as JSON."""
    return value.try_cast("string")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    lookup = F.create_map(
        *[F.lit(name) for pair in type_names.items() for name in pair]
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(lookup, spark_type), F.lit("number"))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer, accepting forms such as 7, 7.0 and 7e0."""
    decimal_value = text.try_cast("decimal(38,18)")
    integer_value = decimal_value.try_cast("bigint")
    # Comparing as doubles catches fractions too small for the decimal scale, such as 1e-30.
    is_integer = (integer_value == decimal_value) & (
        integer_value == text.try_cast("double")
    )
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    ).when(text.rlike(_SCIENTIFIC_NOTATION_PATTERN) & is_integer, integer_value)


def parse_amount(text: Column) -> Column:
    """Parse a JSON number as a double."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_time(text: Column, value: Column) -> Column:
    """Parse a ``timestamp_ntz`` from a timezone-naive ISO string, or from epoch microseconds if ``value`` is an integer."""
    micros = text.try_cast("bigint")
    is_in_range = micros.between(
        epoch_micros(timestamp_ntz_literal(datetime.min)),
        epoch_micros(timestamp_ntz_literal(datetime.max)),
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")).when(
        is_in_range & (F.schema_of_variant(value) == "BIGINT"),
        from_epoch_micros(micros),
    )
