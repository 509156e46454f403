"""Streaming exact deduplication, with disk-backed keyed state that never expires.

Incoming documents are reduced to fingerprints. For each digest, a RocksDB state store keeps the key and file
path of the first document seen. Every later document with that digest is a duplicate candidate and is compared
with the first byte for byte. Only the texts of candidates and their first-seen documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall import files
from flagfall.llm.corpus import document_key, fetch_texts, join_lookup, filter_documents
from flagfall.llm.text import ascii_lower, text_or_empty
from flagfall.session import materialize, create_scratch_dir
from flagfall.streaming.runner import (
    process_available_batches,
    stream_files,
    write_batch,
)

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_KEY_SCHEMA = "key struct<doc_id: bigint, content: bigint>"
_FINGERPRINT_SCHEMA = f"{_KEY_SCHEMA}, digest string, file string"
_LEDGER_SCHEMA = f"{_KEY_SCHEMA}, digest string, variant string"

_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "128",
    "rocksdb.allowFAllocate": "false",
    "unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class DuplicateIndex:
    """Index of the documents seen so far, persisted in a shared ``folder``. Interrupted calls are safe to retry.

    Texts of any length are duplicates if they are identical after ASCII lowercasing, with null treated as
    empty. Different texts with the same ``digest`` (hash collisions) are never merged.
    """

    spark: SparkSession
    folder: str
    digest: Callable[[Column], Column] = sha256

    def consume_files(
        self, pattern: str, bytes_per_batch: int | None = None
    ) -> DuplicateIndex:
        """Ingest new Parquet files from a directory or glob. Previously ingested files must remain readable."""

        def write_fingerprints(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, self._path("arrivals"), str(batch_id))

        def load_documents(locators: DataFrame) -> DataFrame:
            paths = [row.file for row in locators.select("file").distinct().collect()]
            return self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(
                *map(files.from_uri, paths)
            )

        doc_stream = stream_files(
            self.spark, pattern, _DOCUMENT_SCHEMA, bytes_per_batch
        )
        process_available_batches(
            self._fingerprints(doc_stream, F.col("_metadata.file_path")),
            self._path("progress"),
            write_fingerprints,
        )
        return self._judge_arrivals(load_documents, bytes_per_batch)

    @classmethod
    def of(
        cls, docs: DataFrame, digest: Callable[[Column], Column] = sha256
    ) -> DuplicateIndex:
        """Build a temporary index from a DataFrame. Documents are looked up by key, without a file path."""
        index = cls(
            docs.sparkSession,
            create_scratch_dir(docs.sparkSession, "duplicates"),
            digest,
        )
        index._fingerprints(docs, F.lit("")).write.parquet(index._path("arrivals", "0"))
        return index._judge_arrivals(lambda locators: docs)

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``key`` for each ingested row.

        Each duplicate group keeps the document with the largest ID, regardless of arrival order; null IDs rank
        lowest. Repeated rows of a document each count towards ``group_size`` and get the same decision.
        """
        files.ensure_directory(self.spark, self._path("ledger"))
        reader = self.spark.read.schema(_LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        ledger = reader.parquet(self._path("ledger")).select(
            "key", F.struct("digest", "variant").alias("text")
        )
        groups = ledger.groupBy("text").agg(
            F.max("key").alias("keeper"), F.count("*").alias("size")
        )
        canonical_key = F.coalesce("keeper", "key")
        return join_lookup(ledger, groups.filter("size > 1"), "text", "left").select(
            "key.doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (canonical_key == F.col("key")).alias("kept"),
            "text.digest",
            "key",
        )

    def _fingerprints(self, docs: DataFrame, file_path: Column) -> DataFrame:
        digest = self.digest(ascii_lower(text_or_empty()))
        return docs.select(
            document_key().alias("key"), digest.alias("digest"), file_path.alias("file")
        )

    def _judge_arrivals(
        self,
        load_documents: Callable[[DataFrame], DataFrame],
        bytes_per_batch: int | None = None,
    ) -> DuplicateIndex:
        """Update the state with new fingerprints. Each micro-batch holds the fingerprints and updated state rows."""
        fingerprints = stream_files(
            self.spark,
            self._path("arrivals", "[0-9]*"),
            _FINGERPRINT_SCHEMA,
            bytes_per_batch,
        )
        # current_timestamp() is the batch timestamp, even on replay, so a later document never replaces the first.
        # Partial aggregation reduces a hot digest to one row per task before it reaches the state store.
        state = (
            fingerprints.withColumn("seen_at", F.current_timestamp())
            .groupBy("digest")
            .agg(
                F.min(F.struct("seen_at", "key", "file")).alias("first"),
                F.count("*").alias("times_seen"),
            )
        )
        state_updates = state.select("first.key", "digest", "first.file", "times_seen")
        stream = fingerprints.unionByName(state_updates, allowMissingColumns=True)
        with _use_rocksdb_state_store(self.spark):
            process_available_batches(
                stream,
                self._path("state"),
                partial(self._record, load_documents),
                "update",
            )
        return self

    def _record(
        self,
        load_documents: Callable[[DataFrame], DataFrame],
        batch: DataFrame,
        batch_id: int,
    ) -> None:
        """Write a micro-batch to the ledger. On a hash collision, store the normalized text as ``variant``."""
        # Streaming disables adaptive query execution. Re-reading the batch in the caller's session restores it.
        path = files.join(create_scratch_dir(self.spark, "batch"), "rows")
        batch.write.parquet(path)
        stored_batch = self.spark.read.schema(batch.schema).parquet(path)
        fingerprints = stored_batch.filter("times_seen IS NULL").drop("times_seen")
        first_seen = stored_batch.filter("times_seen > 1").selectExpr(
            "digest", "key AS first_key", "file AS first_file"
        )
        candidates = materialize(
            join_lookup(fingerprints, first_seen, "digest").filter("key != first_key")
        )

        locators = candidates.select("key", "file").union(
            candidates.select("first_key", "first_file")
        )
        raw_texts = fetch_texts(load_documents(locators), locators)
        normalized_texts = materialize(
            raw_texts.select("key", ascii_lower(text_or_empty()).alias("variant"))
        )
        text_pairs = (
            candidates.select("key", "first_key")
            .join(normalized_texts.hint("merge"), "key")
            .join(
                normalized_texts.toDF("first_key", "first_text").hint("merge"),
                "first_key",
            )
        )
        collisions = (
            text_pairs.filter("variant != first_text")
            .select("key", "variant")
            .distinct()
        )
        ledger_entries = join_lookup(
            fingerprints.drop("file"), collisions, "key", "left"
        )
        write_batch(ledger_entries, self._path("ledger"), str(batch_id))

    def _path(self, *parts: str) -> str:
        return files.join(self.folder, *parts)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID and all its columns. See `DuplicateIndex`."""
    return filter_documents(docs, DuplicateIndex.of(docs).decisions())


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use a memory-bounded RocksDB state store for streams started in the block. Existing settings take precedence."""
    defaults = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _STATE_STORE_CONFIG.items()
    }
    missing_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
