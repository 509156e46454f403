"""Helpers for comparing a batch with a target table by key and handling schema changes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall.operators.joins import join_null_safe

SchemaPolicy = Literal["fail", "ignore"]


class SchemaChangeError(ValueError):
    """Raised on a schema mismatch. ``changes`` maps each changed column to 'added', 'removed' or 'retyped'."""

    def __init__(self, changes: dict[str, str]):
        details = ", ".join(
            f"{column} is {change}" for column, change in changes.items()
        )
        super().__init__(f"the batch does not match the stored table: {details}")
        self.changes = changes


def detect_schema_changes(
    target_schema: StructType, batch_schema: StructType
) -> dict[str, str]:
    """Return the columns added, removed or retyped in the batch, ignoring column order and nullability."""
    old_types = {field.name: field.dataType.simpleString() for field in target_schema}
    new_types = {field.name: field.dataType.simpleString() for field in batch_schema}
    return {
        name: (
            "added"
            if name not in old_types
            else "removed" if name not in new_types else "retyped"
        )
        for name in {**old_types, **new_types}
        if old_types.get(name) != new_types.get(name)
    }


def align_schema(
    batch_df: DataFrame, target_schema: StructType, on_schema_change: SchemaPolicy
) -> DataFrame:
    """Align the batch with the target schema according to ``on_schema_change``.

    'fail' raises `SchemaChangeError` on any change. 'ignore' drops added columns, fills removed
    columns with null and casts retyped columns to the target type.
    """
    if on_schema_change not in ("fail", "ignore"):
        raise ValueError(
            f"on_schema_change must be 'fail' or 'ignore', not {on_schema_change!r}"
        )
    changes = detect_schema_changes(target_schema, batch_df.schema)
    if changes and on_schema_change == "fail":
        raise SchemaChangeError(changes)
    aligned_columns = {
        name: (F.lit(None) if change == "removed" else F.col(name)).cast(
            target_schema[name].dataType
        )
        for name, change in changes.items()
        if change != "added"
    }
    return batch_df.withColumns(aligned_columns).select(*target_schema.names)


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing_df``, using null-safe equality.

    An anti join cannot broadcast its left side, so ``existing_df`` is first filtered with a semi join.
    This avoids shuffling the large side when the batch is small.
    """
    matched_keys_df = join_null_safe(
        existing_df.select(*keys), batch_df.select(*keys), keys, "left_semi"
    ).distinct()
    return join_null_safe(batch_df, matched_keys_df, keys, "left_anti")
