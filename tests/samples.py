"""Small hand-written test datasets and helpers for converting between Python rows and tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from flagfall.session import create_local_df
from flagfall.sources.fleets import trip_records
from flagfall.sources.tables import SCHEMAS, ZONE_SCHEMA

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Trip(NamedTuple):
    """A row of the raw ``yellow_taxi_trips`` table."""

    vendor: int | None
    pickup: datetime | None
    dropoff: datetime | None
    origin: int | None = 1
    destination: int | None = 2
    fare: float | None = 10.0
    tip: float | None = 1.0
    passengers: int | None = 1
    miles: float | None = 2.0
    payment: int | None = 1
    file_year: int = 2024
    file_month: int = 1


def at(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def make_trip(
    pickup: str | datetime | None,
    vendor: int | None = 1,
    seconds: float | None = 600,
    **fields,
) -> Trip:
    """Build a trip lasting ``seconds``. The file year and month default to those of the pickup."""
    start = at(pickup)
    end = (
        None if start is None or seconds is None else start + timedelta(seconds=seconds)
    )
    file_defaults = (
        {} if start is None else {"file_year": start.year, "file_month": start.month}
    )
    return Trip(vendor, start, end, **(file_defaults | fields))


ZONES = [
    (1, "Harbour", "Old Quay", "Inner"),
    (2, "Uplands", "Mill Lane", "Outer"),
    (3, "Uplands", "Mill Lane", "Outer"),
    (4, "Uplands", "Airfield", "Airports"),
    (5, "Unknown", "N/A", "N/A"),
    (6, "N/A", None, None),
]

# Twelve records for nine distinct trips, covering every threshold, tie and null case that the marts handle.
EDGE_TRIPS = [
    make_trip("2024-01-01 10:00:59", seconds=1, fare=10.125),
    make_trip("2024-01-01 10:00:59", seconds=1, fare=10.125),
    make_trip("2024-01-01 10:00:59", seconds=1741, origin=4, fare=70.0, tip=5.0),
    make_trip("2024-01-01 10:00:59", vendor=2, seconds=1199, fare=50.0, tip=2.0),
    make_trip("2024-01-06 08:10:00", seconds=59, origin=2, fare=100.0, tip=None),
    make_trip(
        "2024-01-06 08:40:00", vendor=2, seconds=-300, origin=3, fare=200.004, tip=10.0
    ),
    make_trip("2024-01-31 23:59:30", seconds=630, origin=4, fare=200.01, tip=20.0),
    make_trip(
        "2024-02-01 00:00:00",
        vendor=None,
        seconds=None,
        origin=999,
        fare=None,
        tip=None,
    ),
    make_trip(
        "2024-02-02 12:00:00", vendor=2, seconds=2700, origin=5, fare=500.0, tip=0.0
    ),
    make_trip("2024-02-03 09:00:00", seconds=300, origin=6, fare=-5.0, tip=None),
    make_trip(None, vendor=2, fare=7.0, tip=0.0),
    make_trip(None, vendor=2, origin=2, fare=9.0, tip=0.0),
]


def make_raw_df(spark: SparkSession, trips: Iterable[Trip]) -> DataFrame:
    return create_local_df(spark, trips, SCHEMAS["yellow_taxi_trips"])


def records(
    spark: SparkSession, trips: Iterable[Trip], *extra_columns: str
) -> DataFrame:
    return trip_records(make_raw_df(spark, trips), *extra_columns)


def zones(spark: SparkSession, rows: Iterable[Sequence] = ZONES) -> DataFrame:
    return create_local_df(spark, rows, ZONE_SCHEMA)


def row_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return a multiset of row tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(map(tuple, rows))


def write_parquet(
    path: Path, rows: Iterable[Sequence], schema: str = SCHEMAS["yellow_taxi_trips"]
) -> Path:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(", "))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        ),
        path,
    )
    return path


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each input table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


def list_data_files(directory: str | Path) -> set[str]:
    """List Parquet files under ``directory``. Spark file names are unique, so an unchanged set means no rewrite."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written by each stage run in the ``with`` block. The list is populated on exit."""
    return stage_figures(spark, "shuffleWriteRecords")


@contextmanager
def stage_figures(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Collect a Spark metric for each stage run in the ``with`` block. The list is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metric_values = []

    def get_stage_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        latest_job = jvm_context.statusStore().jobsList(None).headOption()
        return set(
            range(
                max(map(int, latest_job.get().stageIds().mkString(" ").split())) + 1
                if latest_job.isDefined()
                else 0
            )
        )

    previous_stage_ids = get_stage_ids()
    yield metric_values
    for stage_id in get_stage_ids() - previous_stage_ids:
        # Spark may already have evicted skipped stages from the status store.
        with suppress(Py4JJavaError):
            metric_values.append(
                getattr(jvm_context.statusStore().lastStageAttempt(stage_id), metric)()
            )
