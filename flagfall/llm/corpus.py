"""Shared helpers for keying documents and joining operator results back to them.

Corpus-wide operations run on narrow rows that carry a document's ``key`` instead of its text. The results
are joined back to the full documents in a single final join.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flagfall import files
from flagfall.llm.text import text_or_empty
from flagfall.operators.joins import semi_join
from flagfall.session import materialize, create_scratch_dir, enable_pickle_by_value
from flagfall.sources.tables import table_path

BROADCAST_CONFIG_KEY = "spark.flagfall.broadcastBytes"
BROADCAST_BYTES = 32 << 20

_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def document_key() -> Column:
    """Build a composite key from the document ID and text hash. It is non-null and stable across task retries."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("content"),
    )


def temp_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any input column."""
    name = f"_{base_name}"
    return (
        temp_column_name(docs, name) if name in map(str.lower, docs.columns) else name
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, eagerly materializing the lookup to shared storage.

    If its measured, uncompressed size is within ``spark.flagfall.broadcastBytes``, the lookup is broadcast to
    avoid shuffling ``df``. Otherwise a sort-merge join shuffles both sides. The materialized lookup has no
    partitioning for Spark to preserve, so adaptive query execution can split skewed keys in ``df`` across tasks.
    """
    spark = df.sparkSession
    path = files.join(create_scratch_dir(spark, "lookup"), "rows")
    lookup.write.parquet(path)
    stored_lookup = spark.read.schema(lookup.schema).parquet(path)
    threshold = int(spark.conf.get(BROADCAST_CONFIG_KEY, str(BROADCAST_BYTES)))
    uncompressed_bytes = F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*stored_lookup.columns)))), F.lit(0)
    )
    can_broadcast = (
        files.get_disk_usage(spark, path)[1] <= threshold
        and stored_lookup.agg(uncompressed_bytes).first()[0] <= threshold
    )
    return df.join(
        stored_lookup.hint("broadcast" if can_broadcast else "merge"), on, how
    )


def fetch_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``key`` and ``text`` for the documents matching ``keys``, deduplicated by key. See `semi_join`."""
    distinct_keys = materialize(keys.select("key").distinct())
    return semi_join(
        docs.select(document_key().alias("key"), "text"),
        distinct_keys,
        distinct_keys.count(),
    ).dropDuplicates(["key"])


def annotate_documents(
    docs: DataFrame,
    doc_annotations: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left join ``doc_annotations`` and add the columns ``build_columns`` derives from each match (null if unmatched)."""
    annotation_col = temp_column_name(docs, "found")
    join_key = temp_column_name(docs, "key")
    lookup = doc_annotations.select(
        F.col("key").alias(join_key),
        F.struct(*doc_annotations.drop("key").columns).alias(annotation_col),
    )
    joined = join_lookup(
        docs.withColumn(join_key, document_key() if key is None else key),
        lookup,
        join_key,
        "left",
    )
    return joined.withColumns(build_columns(F.col(annotation_col))).drop(
        join_key, annotation_col
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct expression once per row and add its fields as top-level columns."""
    temp_col = temp_column_name(docs, "fields")
    # Explode stops Spark from inlining the expression into downstream filters, each with its own Python worker.
    with_struct = docs.withColumn(temp_col, F.explode(F.array(struct_expr)))
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator``, keeping its output rows and ``text``, restoring other input columns and dropping new ones."""
    original_col = temp_column_name(docs, "original")
    result = operator(
        docs.withColumn(original_col, F.struct("*").withField("text", F.lit("")))
    )
    return result.select(
        F.col(original_col).withField("text", F.col("text")).alias(original_col)
    ).select(f"{original_col}.*")


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept``. ``decisions`` must have a ``key`` for each row of ``docs``."""
    join_key = temp_column_name(docs, "key")
    decisions_by_key = decisions.groupBy(F.col("key").alias(join_key)).agg(
        F.every("kept").alias("kept"), F.count("*").alias("n")
    )
    dropped_or_duplicated = materialize(decisions_by_key.where("NOT kept OR n > 1"))
    keyed_docs = docs.withColumn(join_key, document_key())
    filtered_docs = join_lookup(
        keyed_docs, dropped_or_duplicated.select(join_key), join_key, "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.where("kept").select(join_key)
    if not duplicate_keys.isEmpty():
        filtered_docs = filtered_docs.union(
            join_lookup(
                keyed_docs, duplicate_keys, join_key, "left_semi"
            ).dropDuplicates([join_key])
        )
    return filtered_docs.drop(join_key)


def apply_value_udf(
    spark: SparkSession, function: Callable, result_type: str, values: Column
) -> Column:
    """Apply a Python function to each value using an Arrow UDF.

    Texts can be long, so batches are capped at a few megabytes unless the session already sets a limit.
    """
    enable_pickle_by_value()
    if _BATCH_CONFIG_KEY not in spark.conf.getAll:
        spark.conf.set(_BATCH_CONFIG_KEY, _BATCH_BYTES)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in batch], arrow_type)

    return F.arrow_udf(process_batch, spark_type)(values)


def apply_text_udf(
    spark: SparkSession, function: Callable[[bytes], object], result_type: str
) -> Column:
    """Run `apply_value_udf` on the UTF-8 bytes of ``text``. On bytes, ``lower`` and ``split`` are ASCII-only."""
    return apply_value_udf(spark, function, result_type, text_or_empty().cast("binary"))
