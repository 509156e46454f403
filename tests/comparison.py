"""Helpers for comparing a Spark result with an equivalent DuckDB SQL query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats get a tolerance for summation order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not left.equals(right):
            row = next(
                index
                for index, pair in enumerate(zip(left, right, strict=True))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} instead of {expected.slice(row, 1).to_pylist()}"
            )


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        assert_same_table(result.toArrow(), connection.sql(query).to_arrow_table())
