"""JSON-serializable declarations of a layer's external tables and views, which any session can register."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flagfall.sources.layouts import Layout, find_layouts, list_landed_files
from flagfall.warehouse import catalog

_LANDED_FILES_PROPERTY = "flagfall.landed_files"
_STRING_OR_QUALIFIER = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--.*|\b(\w+)(?=`?\s*\.)"""
)


@dataclass(frozen=True)
class LandedFiles:
    """Files matching ``pattern`` in the ``year=``/``month=`` partitions of ``root``, conformed to one schema.

    Registered as a view that unions one external table per file layout. Each scan is pruned to its own files
    before any are opened, so files with a different schema cannot fail the query. The view includes only the
    files that had landed when it was last registered.
    """

    root: str
    schema: str
    pattern: str | None

    def publish(self, spark: SparkSession, name: str) -> None:
        database, _, table = name.rpartition(".")
        catalog.create_database(
            spark,
            f"{database}_layouts",
            spark.catalog.getDatabase(database).locationUri,
        )
        target_schema = StructType.fromDDL(self.schema)
        selects = []
        for index, layout in enumerate(
            find_layouts(
                list_landed_files(spark, self.root, self.pattern), target_schema
            )
        ):
            layout_table = f"{database}_layouts.{table}_{index}"
            options = {"pathGlobFilter": self.pattern or "*.parquet"}
            catalog.declare_external_table(
                spark, layout_table, self.root, layout.read_schema(), options=options
            )
            selects.append(
                f"SELECT {', '.join(layout.conversions(target_schema))}, year, month FROM {catalog.quote_identifier(layout_table)} "
                f"WHERE _metadata.file_path IN ({', '.join(map(catalog.literal, layout.uris))})"
            )
        null_columns = ", ".join(Layout([], {}).conversions(target_schema))
        query = (
            " UNION ALL ".join(selects)
            or f"SELECT {null_columns}, int(NULL) AS year, string(NULL) AS month LIMIT 0"
        )
        catalog.materialize_view(
            spark, name, query, {_LANDED_FILES_PROPERTY: json.dumps(asdict(self))}
        )

    @classmethod
    def published_as(cls, spark: SparkSession, name: str) -> LandedFiles:
        return cls(
            **json.loads(
                catalog.get_table_properties(spark, name)[_LANDED_FILES_PROPERTY]
            )
        )


@dataclass(frozen=True)
class ExternalTable:
    """A table over externally stored files. ``definition`` is the DDL that follows ``CREATE TABLE name``."""

    definition: str

    def publish(self, spark: SparkSession, name: str) -> None:
        catalog.drop(spark, name)
        spark.sql(f"CREATE TABLE {catalog.quote_identifier(name)} {self.definition}")
        catalog.refresh_table(
            spark, name, partitioned="PARTITIONED BY" in self.definition
        )


@dataclass(frozen=True)
class View:
    """A SQL view. ``layers`` maps its environment's database names, as used in the query, to their layers."""

    query: str
    layers: dict[str, str]

    def moved_to(self, resolve_database: Callable[[str], str]) -> View:
        """Return a copy with its database qualifiers rewritten for another environment."""
        database_mapping = {
            name: resolve_database(layer) for name, layer in self.layers.items()
        }
        query = _STRING_OR_QUALIFIER.sub(
            lambda match: database_mapping.get((match[1] or "").lower(), match[0]),
            self.query,
        )
        return View(
            query,
            {database_mapping[name]: layer for name, layer in self.layers.items()},
        )

    def publish(self, spark: SparkSession, name: str) -> None:
        catalog.materialize_view(spark, name, self.query)


Declaration = LandedFiles | ExternalTable | View


def to_json(declaration: Declaration | None) -> dict | None:
    return declaration and {
        "kind": type(declaration).__name__,
        "fields": asdict(declaration),
    }


def from_json(payload: dict) -> Declaration:
    classes_by_name = {cls.__name__: cls for cls in (LandedFiles, ExternalTable, View)}
    return classes_by_name[payload["kind"]](**payload["fields"])
