"""Helpers for managing external tables and views in the session catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flagfall import files

_DECLARATION_PROPERTY = "flagfall.declaration"


def quote_identifier(name: str) -> str:
    """Quote each part of a possibly qualified identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {literal(files.qualify_path(spark, location))}"
    )


def declare_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_columns: str | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Register an external table over a Parquet directory and refresh its file listing.

    An existing table is only refreshed if its definition is unchanged; otherwise it is recreated.
    """
    files.ensure_directory(spark, location)
    statement = f"CREATE TABLE {quote_identifier(name)} ({schema.toNullable().toDDL()}) USING parquet"
    if options:
        statement += f" OPTIONS {_format_sql_properties(options)}"
    if partition_columns:
        statement += f" PARTITIONED BY ({partition_columns})"
    statement += f" LOCATION {literal(files.qualify_path(spark, location))}"

    if not spark.catalog.tableExists(name) or get_table_properties(spark, name).get(
        _DECLARATION_PROPERTY
    ) != _hash_statement(statement):
        drop(spark, name)
        spark.sql(
            f"{statement} TBLPROPERTIES {_format_sql_properties({_DECLARATION_PROPERTY: _hash_statement(statement)})}"
        )
    refresh_table(spark, name, partitioned=partition_columns is not None)


def refresh_table(spark: SparkSession, name: str, partitioned: bool) -> None:
    """Discover new partitions and files of an external table without modifying any data."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def materialize_view(
    spark: SparkSession,
    name: str,
    query: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace a view. It stores no rows, so it always reflects its source tables."""
    properties_clause = (
        f"TBLPROPERTIES {_format_sql_properties(properties)}" if properties else ""
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(name)} {properties_clause} AS {query}"
    )
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the catalog metadata of a table or view, such as its 'Type', 'Location' or 'View Text'."""
    entries = [
        (row.col_name, row.data_type)
        for row in spark.sql(f"DESCRIBE EXTENDED {quote_identifier(name)}").collect()
    ]
    header_index = [label for label, _ in entries].index("# Detailed Table Information")
    return dict(entries[header_index + 1 :])


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(name)}").collect())


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of the tables and permanent views in a database."""
    table_rows = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    return sorted(row.tableName for row in table_rows if not row.isTemporary)


def drop(spark: SparkSession, name: str) -> None:
    """Drop a table or view if it exists. The files of an external table are not deleted."""
    if spark.catalog.tableExists(name):
        object_type = (
            "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        )
        spark.sql(f"DROP {object_type} {quote_identifier(name)}")


def _hash_statement(statement: str) -> str:
    return hashlib.sha256(statement.encode()).hexdigest()


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    return (
        "("
        + ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in properties.items()
        )
        + ")"
    )
