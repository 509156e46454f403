"""Tests for content-defined chunking and substring deduplication."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np

from flagfall.llm.substring_dedup import Chunker, gear_hashes, remove_repeated_passages
from tests.llm.samples import (
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.samples import row_multiset


def test_gear_hashes_match_rolling_hash_recurrence():
    data = np.frombuffer(generate_text(1).encode(), np.uint8)
    expected_hash = 0
    for position, actual_hash in enumerate(gear_hashes(data)):
        expected_hash = (
            2 * expected_hash + int(gear_hashes(data[position : position + 1])[0])
        ) % 2**16
        assert actual_hash == expected_hash


def test_chunks_cover_text_and_insertion_changes_only_nearby_chunks():
    words = generate_text(1, 2000).split()
    text = " ".join(words).encode()
    digests, _, byte_bounds, word_bounds = Chunker()(text)
    chunks = [text[start:end] for start, end in pairwise(byte_bounds)]
    word_counts = np.diff(word_bounds)
    assert (
        b"".join(chunks) == text
        and [len(chunk.split()) for chunk in chunks] == word_counts.tolist()
    )
    assert word_counts.sum() == len(words) and word_counts.max() <= Chunker().window
    for position in range(0, 2000, 97):
        new_digests = Chunker()(
            " ".join([*words[:position], "inserted", *words[position:]]).encode()
        )[0]
        assert word_counts[~np.isin(digests, new_digests)].sum() <= 3 * Chunker().window


def test_removes_only_later_occurrences_of_long_passages(spark, either_join):
    rng = Random(1)
    passages = [generate_text(seed, 51) for seed in range(100)]
    contexts = [
        (
            generate_text(n, rng.randrange(40)),
            generate_text(-n, rng.randrange(40))[::-1],
        )
        for n in range(1000, 1200)
    ]
    texts = [
        f"{prefix} {passage}\n{suffix}"
        for (prefix, suffix), passage in zip(contexts, passages * 2, strict=True)
    ]
    result = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [row.text for row in result[:100]] == texts[:100]
    assert all(24 <= row.n_repeated_words <= 51 for row in result)
    for row, original_text, earlier_text in zip(
        result[100:], texts[100:], texts, strict=False
    ):
        ((start, end),), data = row.removed_spans, original_text.encode()
        assert (
            data[start:end].decode().strip() in earlier_text
            and row.text.encode() == data[:start] + data[end:]
        )
        assert (row.n_removed_words, row.n_removed_bytes) == (
            len(data[start:end].split()),
            end - start,
        )


def test_preserves_short_repeated_sentence(spark):
    texts = [
        f"{generate_text(seed)} {generate_text(0, 20)} {generate_text(seed + 500)}"
        for seed in range(1, 100)
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_passages(documents(spark, texts))
        )
    ] == texts


def test_deduplicates_passages_within_document_and_without_whitespace(spark):
    cjk_text = "".join(map(chr, Random(2).sample(range(0x4E00, 0x9000), 200)))
    texts = [f"{generate_text(1)} " * 9, cjk_text, "序" + cjk_text]
    repetitive_row, first_cjk_row, second_cjk_row = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts))
    )
    assert (
        repetitive_row.text.startswith(generate_text(1))
        and len(split_words(repetitive_row.text)) < 120
    )
    assert first_cjk_row.text == cjk_text and len(second_cjk_row.text) < 30


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [
        (None, generate_text(1), None),
        *[(5, generate_text(1), None), (7, generate_text(1), None)] * 2,
    ]
    result_df = remove_repeated_passages(table(spark, rows))
    expected = [(None, "", 80), *[(5, generate_text(1), 0), (7, "", 80)] * 2]
    assert row_multiset(result_df, "doc_id", "text", "n_removed_words") == row_multiset(
        expected
    )
