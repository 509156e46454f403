"""Shared fixtures: the Spark session, input tables and empty warehouses."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from flagfall.session import build_session
from flagfall.warehouse.environment import Warehouse
from tests.odd_tables import odd_tables
from tests.samples import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        # A time zone with daylight saving exposes results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tests", "local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", name="odd_tables")
def odd_tables_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), catalog_prefix=None)


@pytest.fixture
def sql_warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse that registers its tables in the SQL catalog under a prefix unique to the test."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), catalog_prefix=f"t{uuid.uuid4().hex[:8]}_"
    )
