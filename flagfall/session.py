"""Spark session configuration, shared scratch storage, and caching and checkpointing helpers."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configuration, which Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULTS = {
    # Split skewed join partitions even if this adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.hive.gatherFastStats": "false",
}

_CODEC = "spark.sql.parquet.compression.codec"
# Snappy cannot compress the hexadecimal trip IDs. Zstandard makes trip tables a third smaller.
COMPRESSION = {_CODEC: "zstd", "parquet.compression.codec.zstd.level": "1"}
# Parquet v2 delta-encodes timestamps, which is compact for trips sorted by pickup time.
PARQUET_FORMAT = COMPRESSION | {"parquet.writer.version": "v2"}

CLUSTER_DEFAULTS = {
    # The shuffle partition size also determines the output file size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    **COMPRESSION,
}

# In local mode, opening and listing files is cheaper than Spark's defaults assume.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

# Up to this many output partitions, a task uses concurrent writers instead of sorting its rows first.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "48"


def build_session(
    app_name: str = "flagfall",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Build a SparkSession tuned for the library's jobs. The tuning does not affect their results.

    Defaults apply only to keys not set in ``settings`` or the submitted configuration.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in (
        DEFAULTS | (LOCAL_DEFAULTS if _is_local(spark) else CLUSTER_DEFAULTS)
    ).items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the `PARQUET_FORMAT` options unless the session overrides them."""
    get_conf = rows.sparkSession.conf.get
    options = {
        key: get_conf(key, None) or get_conf(f"spark.hadoop.{key}", value)
        for key, value in PARQUET_FORMAT.items()
    }
    return rows.write.option("compression", options.pop(_CODEC)).options(**options)


def partitioned_writer(rows: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a partitioned `parquet_writer`, for data where each task writes to only a few partitions.

    Spark has no per-write option to skip the sort, so concurrent writers are enabled on the session if unset.
    """
    if rows.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
        rows.sparkSession.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    return parquet_writer(rows).partitionBy(*partition_columns)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flagfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory in shared storage that is removed when the application exits."""
    scratch_dir = files.ManagedDirectory(spark, get_checkpoint_dir(spark), label)
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. The checkpoint survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet to enable column pruning and accurate size estimates for joins.

    A small lookup table materialized this way is broadcast before the large side of the join is shuffled.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_dir(spark, "table"), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def enable_pickle_by_value() -> None:
    """Pickle the library's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
