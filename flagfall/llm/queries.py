"""Queries that run the text operators on a data directory's ``documents`` table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import pieces
from flagfall.llm.corpus import read_documents
from flagfall.llm.exact_dedup import DuplicateIndex
from flagfall.llm.license_scan import scan_licenses
from flagfall.llm.mixing import cyclic_weights, mix_sources
from flagfall.llm.near_dedup import find_near_duplicates
from flagfall.llm.pii import replace_personal_data
from flagfall.llm.quality import apply_quality_rules
from flagfall.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM_KIND, scan_secrets
from flagfall.llm.substring_dedup import remove_repeated_passages
from flagfall.session import create_scratch_dir
from flagfall.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SECRET_CONFIG_KEY = "spark.flagfall.surrogateSecret"
# This secret is public, so its surrogates are open to dictionary attacks. Set your own for real data.
DEMO_SECRET = "flagfall demonstration"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table's files through a new duplicate index and return each document's keep/drop decision."""
    index = DuplicateIndex(spark, create_scratch_dir(spark, "duplicates"))
    # The braces make the path a glob, which a streaming source accepts for both a single file and a directory.
    decisions = index.consume_files(table_path(data_dir, "{documents}")).decisions()
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates keyed by ``spark.flagfall.surrogateSecret``."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    return replace_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text"), secret
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and text with per-source boilerplate removed."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    boilerplate_columns = ["depleted", "n_removed_lines", "n_removed_words", "text"]
    quality_df = apply_quality_rules(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", *boilerplate_columns
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes, including repeats, to a weighted mix the size of the corpus."""
    docs = read_documents(spark, data_dir).withColumn(
        "row", F.monotonically_increasing_id()
    )
    mixed_df = mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), keep_unused=True)
    doc_columns = ["doc_id", "size", "source_size", "target"]
    copy_counts = mixed_df.groupBy("row", *doc_columns, "source", "rate").agg(
        F.count("copy").alias("copies")
    )
    return copy_counts.select(
        *doc_columns,
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = pieces.encode(read_documents(spark, data_dir), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each text and report what was removed."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of known-pattern spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, KNOWN_SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license family mentions, detected notices and highest notice score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )
