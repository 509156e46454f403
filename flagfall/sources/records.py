"""Schemaless bronze records: one semi-structured object per trip, with fields extracted by name."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.json_values import (
    json_text,
    json_type,
    parse_amount,
    parse_id,
    parse_time,
)
from flagfall.sources.fleets import TRIP_FIELDS

_FIELD_MAP = "map<string,variant>"


def scan_as_variant(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pass through the ``keep`` columns and pack the rest into a VARIANT object column, ``value``.

    Keys are lowercased and nulls are omitted. Tables with different schemas can be unioned in this form.
    """
    fields = {name.lower(): F.col(name) for name in df.columns if name not in keep}
    # Fast path: most rows have no nulls to omit, and a struct converts more than twice as fast as a map.
    all_non_null = reduce(
        operator.and_, [value.isNotNull() for value in fields.values()]
    )
    field_struct = F.struct(*[value.alias(name) for name, value in fields.items()])
    field_map = F.map_from_arrays(
        F.lit(list(fields)),
        F.array(*[value.cast("variant") for value in fields.values()]),
    )
    non_null_map = F.map_filter(field_map, lambda _, value: value.isNotNull())
    variant = F.when(all_non_null, F.to_variant_object(field_struct)).otherwise(
        F.to_variant_object(non_null_map)
    )
    return df.select(*keep, variant.alias("value"))


def field_names(variant: Column) -> Column:
    """Return the field names of a VARIANT object, sorted by code point."""
    return F.sort_array(F.map_keys(variant.cast(_FIELD_MAP)))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse the JSON in ``value`` into a ``fields`` map of top-level fields, or null if it is not a valid object."""
    # Spark's parser stops after the first value and would accept `{} junk`. To detect trailing content, wrap
    # the text in an array with a sentinel after it, then check that the second element is the sentinel.
    sentinel = F.xxhash64("value")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), "value", F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_fully_parsed = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    fields = F.when(is_fully_parsed, F.try_variant_get("_sealed", "$[0]", _FIELD_MAP))
    # The explode blocks predicate pushdown, so downstream filters on the fields do not reparse the JSON.
    return records_df.withColumn("_sealed", parsed_array).select(
        *records_df.columns, F.explode(F.array(fields)).alias("fields")
    )


def extract_typed(records_df: DataFrame) -> DataFrame:
    """Replace ``value`` with the seven typed trip fields, matching field names case-insensitively.

    Numbers may be quoted. Values that cannot be parsed as the field's type become null and are counted in
    ``bad_fields``. ``is_object`` flags valid JSON objects. Malformed records never fail the job.
    """
    column_names = list(TRIP_FIELDS.values())
    value_columns = {
        f"_value_{name}": F.get(
            F.map_values("fields"),
            F.array_position("_names", source_name).cast("int") - 1,
        )
        for source_name, name in TRIP_FIELDS.items()
    }
    parse_error_flags = [
        (F.col(f"_text_{name}").isNotNull() & F.isnull(name)).cast("int")
        for name in column_names
    ]
    return (
        parse_records(records_df)
        .withColumn(
            "_names", F.transform(F.map_keys("fields"), lambda name: F.lower(name))
        )
        .withColumns(value_columns)
        .withColumns(
            {
                f"_text_{name}": json_text(F.col(f"_value_{name}"))
                for name in column_names
            }
        )
        .withColumns({name: _extract_typed_field(name) for name in column_names})
        .select(
            *[name for name in records_df.columns if name != "value"],
            *column_names,
            sum(parse_error_flags).alias("bad_fields"),
            F.col("fields").isNotNull().alias("is_object"),
        )
    )


def _extract_typed_field(name: str) -> Column:
    text = F.col(f"_text_{name}")
    if name.endswith("_datetime"):
        return parse_time(text, F.col(f"_value_{name}"))
    return parse_id(text) if name.endswith("_id") else parse_amount(text)


def extract_yellow_trip_records(records_df: DataFrame) -> DataFrame:
    """Extract the seven trip fields from the valid JSON objects in yellow taxi files."""
    yellow_df = records_df.filter(F.col("file_name").startswith("yellow_")).select(
        "value"
    )
    return extract_typed(yellow_df).filter("is_object").select(*TRIP_FIELDS.values())


def profile_schema_drift(records_df: DataFrame) -> DataFrame:
    """Count records by file, case-sensitive field name and JSON type.

    A record that is not a valid JSON object is counted once, with a null field name and the type 'invalid'.
    """
    fields_df = parse_records(records_df).select(
        "file_name",
        F.isnull("fields").alias("_invalid"),
        F.explode_outer("fields").alias("field_name", "_value"),
    )
    value_type = F.when(F.col("_invalid"), "invalid").otherwise(
        json_type(F.col("_value"))
    )
    return (
        fields_df.filter(F.col("_invalid") | F.col("field_name").isNotNull())
        .groupBy("file_name", "field_name", value_type.alias("json_type"))
        .agg(F.count("*").alias("record_count"))
    )
