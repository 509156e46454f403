"""Job discovery. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "sources",
    "plans",
    "quality",
    "analytics",
    "streaming",
    "graph",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the jobs from each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"flagfall.{package}.queries") for package in PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
