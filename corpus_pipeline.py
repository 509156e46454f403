"""Pipeline that cleans, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Handling of nulls, duplicate rows and empty tables is documented on each operator:
the first stage filters out null or empty text, and the second removes duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import pieces
from flagfall.llm.corpus import apply_preserving_columns, read_documents
from flagfall.llm.exact_dedup import drop_exact_duplicates
from flagfall.llm.mixing import cyclic_weights, mix_sources
from flagfall.llm.near_dedup import drop_near_duplicates
from flagfall.llm.quality import apply_quality_rules
from flagfall.llm.queries import SOURCE_WEIGHTS
from flagfall.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality filters, strip per-source boilerplate lines and recompute ``n_chars`` if present."""
    valid_docs = apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )
    return (
        valid_docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else valid_docs
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each with its original id."""
    return apply_preserving_columns(
        docs, lambda df: mix_sources(df, cyclic_weights(SOURCE_WEIGHTS))
    )


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each row's text with token ids and flag whether they decode back to the original text."""
    # Shuffles in earlier stages have grown the executor heaps, leaving less memory for Python workers.
    return pieces.encode(docs, verify=True, remembered=80_000).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
