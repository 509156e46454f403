"""Substring deduplication: remove repeated passages, detected as runs of duplicate content-defined chunks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.corpus import annotate_documents, document_key, apply_text_udf
from flagfall.llm.text import replace_spans
from flagfall.session import materialize

# The gear hash has 16 bits, so it depends only on the last 16 bytes.
_GEAR_BITS = 16
_GEAR = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# UTF-8 lead bytes at or above this value start characters of scripts written without spaces.
_UNSPACED_SCRIPTS = 0xE3
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class Chunker:
    """Splits a text before the word with the minimum gear hash in each sliding window of ``window`` words.

    A boundary depends only on nearby bytes, so an insertion only affects boundaries within its window. Unlike
    a bit mask, the minimum hash also bounds chunk size: at most ``window`` words, and half that on
    average. So all but ``2 * window + 7`` words of a repeated passage are guaranteed to be chunked identically.
    Each Chinese, Japanese or Korean character counts as a word.
    """

    window: int = 10

    def __call__(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Return the chunk digests, whether each occurred earlier in the text, and the byte and word boundaries."""
        data = np.frombuffer(text, np.uint8)
        is_space = _IS_SPACE[data]
        word_starts = np.flatnonzero(
            ~is_space & np.append(True, is_space[:-1]) | (data >= _UNSPACED_SCRIPTS)
        )
        is_boundary = np.arange(len(word_starts)) == 0
        if len(word_starts) > self.window:
            windows = sliding_window_view(
                gear_hashes(data)[word_starts[1:] - 1], self.window
            )
            is_boundary[1 + np.arange(len(windows)) + windows.argmin(axis=1)] = True
        boundary_indices = np.flatnonzero(is_boundary)
        byte_bounds = [*word_starts[boundary_indices].tolist(), len(text)]
        chunks = (text[start:end].rstrip() for start, end in pairwise(byte_bounds))
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64).view(
            np.int64
        )
        is_duplicate = np.ones(len(digests), bool)
        is_duplicate[np.unique(digests, return_index=True)[1]] = False
        return (
            digests,
            is_duplicate,
            np.array(byte_bounds, np.int32),
            np.append(boundary_indices, len(word_starts)).astype(np.int32),
        )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + gear[byte]`` after each byte, doubling the window on each pass."""
    hashes, window_size = _GEAR[data], 1
    while window_size < _GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker(), min_words: int = 24
) -> DataFrame:
    """Remove from ``text`` each run of at least ``min_words`` words whose chunks have all occurred before.

    A chunk's first occurrence, in the document with the lowest id, is always kept. With the defaults, every
    later occurrence of a passage of over 50 words is detected, while common sentences are preserved; a few
    words at either end of a passage may remain. Chunks are compared by 64-bit digest, and since a run spans
    several chunks, a single hash collision removes nothing by itself.

    Adds ``n_removed_words``, ``n_removed_bytes`` and ``removed_spans`` (``start`` and exclusive ``end`` as
    UTF-8 byte offsets into the original). ``n_repeated_words`` also counts the retained first occurrences.
    No rows are dropped. Null and empty texts are unchanged, and long texts are chunked in full. Null ids
    sort last. Rows that share an id are not deduplicated against each other.
    """
    chunk_schema = "digest array<long>, is_echo array<boolean>, byte_bounds array<int>, word_bounds array<int>"
    chunked_df = docs.select(
        document_key().alias("key"),
        apply_text_udf(docs.sparkSession, chunker, chunk_schema).alias("chunks"),
    )
    doc_chunks = materialize(
        chunked_df.select(
            F.monotonically_increasing_id().alias("row"), "key", "chunks.*"
        )
    )
    duplicates_df = (
        _find_duplicate_chunks(doc_chunks)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list("number")).alias("repeated"),
            F.sort_array(
                F.collect_list(F.when(F.col("is_later"), F.col("number")))
            ).alias("removed"),
        )
    )

    def find_passages(column: str) -> Column:
        return F.filter(
            _merge_consecutive_chunks(F.col(column)),
            lambda run: run["words"] >= min_words,
        ).alias(column)

    def sum_run_sizes(runs: Column, size_fn: Callable[[Column], Column]) -> Column:
        return F.zeroifnull(
            F.aggregate(
                runs, F.lit(0).cast("long"), lambda acc, run: acc + size_fn(run)
            )
        )

    def build_output_columns(passages: Column) -> dict[str, Column]:
        removed = passages["removed"]
        return {
            "text": replace_spans(F.col("text"), removed, lambda run: F.lit("")),
            "n_repeated_words": sum_run_sizes(
                passages["repeated"], lambda run: run["words"]
            ),
            "n_removed_words": sum_run_sizes(removed, lambda run: run["words"]),
            "n_removed_bytes": sum_run_sizes(
                removed, lambda run: run["end"] - run["start"]
            ),
            "removed_spans": F.coalesce(
                F.transform(removed, lambda run: run.dropFields("words")), F.array()
            ),
        }

    passages_df = doc_chunks.join(duplicates_df.hint("merge"), "row").select(
        "key", find_passages("repeated"), find_passages("removed")
    )
    return annotate_documents(
        docs,
        passages_df.filter(F.size("repeated") > 0).distinct(),
        build_output_columns,
    )


def _find_duplicate_chunks(doc_chunks: DataFrame) -> DataFrame:
    """Return the ``row`` and ``number`` of each chunk with a repeated digest; ``is_later`` flags later occurrences.

    Each digest's owner (its lowest document id) is computed with a partial aggregate and materialized, so
    adaptive execution can split a skewed digest in the join. Only numbers are shuffled, never text.
    """
    rank = F.coalesce("key.doc_id", F.lit(_MAX_ID)).alias("rank")
    exploded = F.posexplode(F.arrays_zip("digest", "is_echo")).alias("number", "chunk")
    chunks = doc_chunks.select("row", rank, exploded).select(
        "row", "rank", "number", "chunk.*"
    )
    digest_stats = chunks.groupBy("digest").agg(
        F.min("rank").alias("owner"), F.count("*").alias("occurrences")
    )
    owners = materialize(digest_stats.filter("occurrences > 1").drop("occurrences"))
    duplicates_df = chunks.join(owners.hint("merge"), "digest")
    return duplicates_df.selectExpr(
        "row", "number", "rank != owner OR is_echo AS is_later"
    )


def _merge_consecutive_chunks(chunk_numbers: Column) -> Column:
    """Merge sorted chunk numbers into consecutive runs, each with its ``start``, ``end`` and ``words``."""

    def build_run(first: Column, last: Column) -> Column:
        start = F.col("byte_bounds")[first]
        end = F.col("byte_bounds")[last + 1]
        word_count = F.col("word_bounds")[last + 1] - F.col("word_bounds")[first]
        return F.struct(
            start.alias("start"), end.alias("end"), word_count.alias("words")
        )

    run_starts = F.filter(
        chunk_numbers,
        lambda number, index: ~F.get(chunk_numbers, index - 1).eqNullSafe(number - 1),
    )
    run_ends = F.filter(
        chunk_numbers,
        lambda number, index: ~F.get(chunk_numbers, index + 1).eqNullSafe(number + 1),
    )
    return F.zip_with(run_starts, run_ends, build_run)
