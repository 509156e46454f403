"""A warehouse environment, such as prod or dev, and its layers."""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flagfall import files
from flagfall.session import create_scratch_dir
from flagfall.warehouse import catalog
from flagfall.warehouse.declarations import Declaration, View, from_json, to_json
from flagfall.warehouse.table import (
    METADATA_FILE,
    JOURNAL,
    CorruptTableError,
    Partitioning,
    Table,
    UnfinishedWriteError,
)

log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
SNAPSHOTS = "snapshots"

_DECLARATIONS_DIR = "_declared"


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored at ``{root}/{env}/{layer}/{name}``.

    Tables are registered in the catalog as ``{catalog_prefix}{env}_{layer}.{name}``; a prefix of None disables
    registration. ``trip_grain`` is the partition granularity at which merged trip tables are rewritten:
    use 'day' once a month of trips reaches terabytes.
    """

    spark: SparkSession
    root: str
    env: str = "prod"
    catalog_prefix: str | None = ""
    default_layer: str = BRONZE
    trip_grain: Literal["month", "day"] = "month"

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse in shared scratch space that lasts until the application ends."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_" if in_catalog else None
        return cls(spark, create_scratch_dir(spark, "warehouse"), catalog_prefix=prefix)

    def environment(self, env: str) -> Warehouse:
        """Return the same warehouse configured for another environment."""
        return replace(self, env=env)

    def folder(self, layer: str | None) -> str:
        return files.join(
            self.root, _normalize_identifier(self.env), self._layer(layer)
        )

    def database(self, layer: str | None) -> str:
        """Return the layer's database name, creating the database if it does not exist."""
        database = self._database_name(layer)
        if not self.spark.catalog.databaseExists(database):
            catalog.create_database(self.spark, database, self.folder(layer))
        return database

    def table(
        self, layer: str | None, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        name = _normalize_identifier(name)
        catalog_name = (
            None if self.catalog_prefix is None else f"{self.database(layer)}.{name}"
        )
        return Table(
            self.spark, files.join(self.folder(layer), name), partitioning, catalog_name
        )

    def layers(self) -> list[str]:
        """List the layers that have a directory in this environment."""
        return files.glob_paths(
            self.spark, files.join(self.root, _normalize_identifier(self.env)), "[a-z]*"
        )

    def table_names(self, layer: str) -> list[str]:
        """List the names of the layer's tables, including dropped ones."""
        metadata_paths = files.glob_paths(
            self.spark, self.folder(layer), f"*/{METADATA_FILE}"
        )
        journal_paths = files.glob_paths(self.spark, self.folder(layer), f"*{JOURNAL}")
        return sorted(
            {
                path.partition("/")[0].removesuffix(JOURNAL)
                for path in metadata_paths + journal_paths
            }
        )

    def stored_tables(self, layer: str) -> list[Table]:
        tables = [self.table(layer, name) for name in self.table_names(layer)]
        return [table.as_stored() for table in tables if table.exists()]

    def view(self, query: str) -> View:
        """Build a view over this environment's databases. In a cloned environment, it reads the clone's databases."""
        layers = sorted({BRONZE, SILVER, GOLD, SNAPSHOTS, *self.layers()})
        return View(query, {self._database_name(layer): layer for layer in layers})

    def declare(self, layer: str, name: str, declaration: Declaration) -> str:
        """Register an external table or view, save its declaration for later sessions, and return its qualified name."""
        qualified_name = f"{self.database(layer)}.{_normalize_identifier(name)}"
        declaration.publish(self.spark, qualified_name)
        self.save_declaration(layer, name, declaration)
        return qualified_name

    def save_declaration(
        self, layer: str, name: str, declaration: Declaration | None
    ) -> None:
        """Save a declaration in the layer's directory. Pass None to clear it."""
        path = files.join(
            self.folder(layer), _DECLARATIONS_DIR, f"{_normalize_identifier(name)}.json"
        )
        if files.read_json(self.spark, path) != to_json(declaration):
            files.write_json(self.spark, path, to_json(declaration))

    def declarations(self, layer: str) -> dict[str, Declaration]:
        """Load the layer's declarations by name, rewriting views to use this session's database names."""
        declarations_dir = files.join(self.folder(layer), _DECLARATIONS_DIR)
        declarations_by_name = {}
        for file_name in files.glob_paths(self.spark, declarations_dir, "*.json"):
            if payload := files.read_json(
                self.spark, files.join(declarations_dir, file_name)
            ):
                declaration = from_json(payload)
                resolved = (
                    declaration.moved_to(self._database_name)
                    if isinstance(declaration, View)
                    else declaration
                )
                declarations_by_name[file_name.removesuffix(".json")] = resolved
        return declarations_by_name

    def register(self) -> Warehouse:
        """Register all stored tables, external tables and views. Required in a new session without a metastore."""
        self._register_tables()
        return self.publish_declarations()

    def publish_declarations(self) -> Warehouse:
        """Register the external tables, then the views, retrying each view until its dependencies exist."""
        pending_views = {}
        for layer in self.layers():
            for name, declaration in self.declarations(layer).items():
                if isinstance(declaration, View):
                    pending_views[f"{self.database(layer)}.{name}"] = declaration
                else:
                    declaration.publish(self.spark, f"{self.database(layer)}.{name}")
        if pending_views:
            self._register_tables()
        while pending_views:
            failures = {}
            for name, view in pending_views.items():
                try:
                    view.publish(self.spark, name)
                except AnalysisException as error:
                    failures[name] = error
            if len(failures) == len(pending_views):
                reasons = "; ".join(
                    f"{name}: {str(error).splitlines()[0]}"
                    for name, error in failures.items()
                )
                raise ValueError(f"{self.env} lacks what these views read. {reasons}")
            pending_views = {name: pending_views[name] for name in failures}
        return self

    def _register_tables(self) -> None:
        """Register stored tables, skipping corrupt or partially committed ones so only queries that use them fail."""
        for table in (
            self.table(layer, name)
            for layer in self.layers()
            for name in self.table_names(layer)
        ):
            try:
                if table.exists():
                    table.register()
            except (CorruptTableError, UnfinishedWriteError) as error:
                log.warning("not registered: %s", error)

    def _database_name(self, layer: str | None) -> str:
        if self.catalog_prefix is None:
            raise ValueError(
                "this warehouse is not in the catalog; give it a catalog_prefix"
            )
        return _normalize_identifier(
            f"{self.catalog_prefix}{_normalize_identifier(self.env)}_{self._layer(layer)}"
        )

    def _layer(self, layer: str | None) -> str:
        return _normalize_identifier(self.default_layer if layer is None else layer)


def materialize_table(
    df: DataFrame, warehouse: Warehouse, layer: str | None, name: str
) -> DataFrame:
    """Overwrite a table with ``df`` and read it back, using the default layer if ``layer`` is None."""
    return warehouse.table(layer, name).replace(df).read()


_IDENTIFIER = re.compile(r"[a-z][a-z0-9_]*")


def _normalize_identifier(name: str) -> str:
    """Trim and lowercase a name, and validate it for use as a directory name and catalog identifier."""
    normalized = name.strip().lower()
    if not _IDENTIFIER.fullmatch(normalized):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores"
        )
    return normalized
