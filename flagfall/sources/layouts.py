"""Conform landed files to a target schema despite drift in column names, types and column sets.

A single Parquet scan cannot reconcile these differences. Instead, tasks read the file footers, and files
with the same stored types for the target columns are grouped into a layout with its own scan and casts.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StructField, StructType

from flagfall import files
from flagfall.functions.clock import EPOCH, to_micros
from flagfall.session import create_local_df, enable_pickle_by_value
from flagfall.sources.task_files import resolve_filesystem

MONTH_PARTITION_GLOB = "year=*/month=*"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_NANOSECONDS = "nanoseconds"
_TEMPORAL_TYPES = ("timestamp_ntz", "timestamp", "date")
# The Spark read type for each Parquet physical type, unless a logical type annotation overrides it.
_PARQUET_TO_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "bigint",
    "INT64": "bigint",
    "INT96": "timestamp",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "string",
}


@dataclass(frozen=True)
class Layout:
    """A group of file URIs and the source type of each target column that is present and readable in them."""

    uris: list[str]
    types: dict[str, str]

    def read_schema(self) -> StructType:
        """Return a schema with only this layout's columns and the year and month partition columns."""
        columns = [
            f"`{name}` {'bigint' if source_type == _NANOSECONDS else source_type}"
            for name, source_type in self.types.items()
        ]
        return StructType.fromDDL(
            ", ".join([*(columns or ["_absent int"]), "year int", "month string"])
        )

    def conversions(self, target_schema: StructType) -> list[str]:
        """Return a SQL cast expression per target column. Missing columns and incompatible values become null."""
        return [
            f"{_build_cast_expr(self.types.get(field.name.lower()), field)} AS `{field.name}`"
            for field in target_schema
        ]


def list_files(
    reader: DataFrameReader | DataStreamReader, root: str, pattern: str | None
) -> DataFrame:
    """List the ``file_path`` of each landed file matching ``pattern``, as a batch or streaming DataFrame."""
    binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    filtered_reader = binary_reader.options(
        pathGlobFilter=pattern or "*.parquet", recursiveFileLookup="true"
    )
    return filtered_reader.load(files.join(root, MONTH_PARTITION_GLOB)).select(
        "_metadata.file_path"
    )


def list_landed_files(spark: SparkSession, root: str, pattern: str | None) -> DataFrame:
    """Run `list_files` in batch mode, returning an empty DataFrame if ``root`` has no partitions yet."""
    if not files.glob_paths(spark, root, MONTH_PARTITION_GLOB):
        return create_local_df(spark, [], "file_path string")
    return list_files(spark.read, root, pattern)


def find_layouts(
    files_df: DataFrame,
    target_schema: StructType,
    newer_than: tuple[str, datetime] | None = None,
) -> list[Layout]:
    """Group the listed files by layout. As in any scan, only file metadata is collected to the driver.

    ``newer_than`` is a (timestamp column, high-water mark) pair. Files are skipped if their footers
    prove that they have no rows after the high-water mark.
    """
    target_columns = {name.lower() for name in target_schema.names}

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                filesystem, path = resolve_filesystem(unquote(uri))
                footer = pq.read_metadata(path, filesystem=filesystem)
                if newer_than is None or _may_have_newer_rows(footer, *newer_than):
                    source_types = {
                        column.path.lower(): _infer_column_type(column)
                        for column in _get_parquet_schema(footer)
                    }
                    layout_types = {
                        name: source_types[name]
                        for name in sorted(target_columns)
                        if source_types.get(name)
                    }
                    yield pa.record_batch(
                        {"uri": [uri], "types": [json.dumps(layout_types)]}
                    )

    enable_pickle_by_value()
    uris_by_layout = defaultdict(list)
    for uri, types_json in sorted(
        files_df.mapInArrow(read_footers, "uri string, types string").collect()
    ):
        uris_by_layout[types_json].append(uri)
    return [
        Layout(uris, json.loads(types_json))
        for types_json, uris in uris_by_layout.items()
    ]


def _get_parquet_schema(footer: pq.FileMetaData) -> pq.ParquetSchema:
    """Return the schema, avoiding the ``footer.schema`` reference cycle that retains footers until the task ends."""
    return pq.ParquetSchema(footer)


def _infer_column_type(column: pq.ColumnSchema) -> str | None:
    logical_type = json.loads(column.logical_type.to_json())
    match logical_type:
        case _ if column.max_repetition_level:
            return None
        case {"Type": "Timestamp", "timeUnit": "nanoseconds"}:
            return _NANOSECONDS
        case {"Type": "Timestamp", "isAdjustedToUTC": is_adjusted_to_utc}:
            return "timestamp" if is_adjusted_to_utc else "timestamp_ntz"
        case {"Type": "Date"}:
            return "date"
        case {"Type": "Decimal", "precision": precision, "scale": scale} if (
            precision <= 38
        ):
            return f"decimal({precision},{scale})"
        case {"Type": "Int", "bitWidth": 64, "isSigned": False}:
            return "decimal(20,0)"
        case {"Type": "None" | "Int" | "String" | "Enum"}:
            return _PARQUET_TO_SPARK_TYPES.get(column.physical_type)
    return None


def _build_cast_expr(source_type: str | None, field: StructField) -> str:
    expr = f"`{field.name}`"
    target_type = field.dataType.simpleString()
    # Timestamps flagged as UTC-adjusted still hold wall-clock times, so use their UTC value without conversion.
    micros_exprs = {
        "timestamp": f"unix_micros({expr})",
        _NANOSECONDS: f"({expr} div 1000 - int({expr} % 1000 < 0))",
    }
    if target_type in _TEMPORAL_TYPES:
        min_micros = to_micros(datetime.min - EPOCH)
        max_micros = to_micros(datetime.max - EPOCH)
        micros_exprs["bigint"] = (
            f"if({expr} BETWEEN {min_micros} AND {max_micros}, {expr}, NULL)"
        )
    if source_type in micros_exprs:
        expr = f"timestampadd(MICROSECOND, {micros_exprs[source_type]}, TIMESTAMP_NTZ '{EPOCH}')"
        source_type = "timestamp_ntz"
    if source_type is None or (
        (source_type in _TEMPORAL_TYPES) != (target_type in _TEMPORAL_TYPES)
        and "string" not in (source_type, target_type)
    ):
        expr = "NULL"
    elif isinstance(field.dataType, IntegralType) and source_type.startswith(
        ("float", "double", "decimal")
    ):
        expr = f"if({expr} % 1 = 0, {expr}, NULL)"
    return f"try_cast({expr} AS {target_type})"


def _may_have_newer_rows(
    footer: pq.FileMetaData, column: str, high_water_mark: datetime
) -> bool:
    column_indices = [
        index
        for index, field in enumerate(_get_parquet_schema(footer))
        if field.path.lower() == column.lower()
    ]
    for row_group_index in range(footer.num_row_groups):
        for column_index in column_indices:
            statistics = (
                footer.row_group(row_group_index).column(column_index).statistics
            )
            max_value = (
                statistics.max
                if statistics is not None and statistics.has_min_max
                else None
            )
            if isinstance(max_value, int):
                if max_value > to_micros(high_water_mark - EPOCH):
                    return True
            elif (
                not isinstance(max_value, datetime)
                or max_value.replace(tzinfo=None) > high_water_mark
            ):
                return True
    return False
