"""Helpers for reading file streams, running queries over the available data, and writing micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from flagfall import files


def file_reader(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes files oldest first, each once per checkpoint."""
    # By default Spark ignores files a week older than the newest, which can skip copies with preserved timestamps.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a directory or glob as a streaming DataFrame."""
    return file_reader(spark, bytes_per_batch).schema(schema).parquet(path)


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Resume from the checkpoint and call ``process_batch`` on each available micro-batch, blocking until done."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batch(batch_df: DataFrame, parent_dir: str, batch_name: str) -> None:
    """Atomically write a micro-batch to the ``batch_name`` subdirectory of ``parent_dir``.

    Replays skip the write if the directory exists. Rewriting it would generate new file names, causing
    downstream streams to read duplicate rows.
    """
    spark = batch_df.sparkSession
    batch_dir = files.join(parent_dir, batch_name)
    if not files.exists(spark, batch_dir):
        with files.ManagedDirectory(spark, parent_dir, "_incoming") as staging_dir:
            batch_df.write.mode("append").parquet(staging_dir.path)
            files.finish_moves(spark, [(staging_dir.path, batch_dir)])
