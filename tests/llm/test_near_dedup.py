"""Tests for SetSketch and near-duplicate connected components, checked against an all-pairs reference."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from flagfall.llm import near_dedup
from flagfall.llm.near_dedup import SimilarityRule, find_near_duplicates
from flagfall.llm.setsketch import SetSketch
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.samples import row_multiset

SKETCH = SetSketch()


def reference_components(
    texts: list[str], threshold: Fraction = Fraction(3, 4)
) -> list[int]:
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(0, len(words), 9)] = "changed"
    return " ".join(words)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 150_000, np.uint64)
    for size, split_index in ((2, 1), (500, 20), (150_000, 70_001)):
        merged = SKETCH.merge(
            SKETCH.registers(elements[:split_index]),
            SKETCH.registers(elements[split_index - 1 : size]),
        )
        assert (merged == SKETCH.registers(elements[:size][::-1])).all()


@pytest.mark.parametrize(
    ("shared", "left", "right"),
    [(3, 1, 0), (300, 50, 50), (300, 100, 0), (50, 300, 100)],
)
def test_jaccard_estimates_are_unbiased(shared, left, right):
    rng, estimates = np.random.default_rng(2), []
    for _ in range(300):
        elements = rng.integers(0, 2**64, left + shared + right, np.uint64)
        left_sketch = SKETCH.registers(elements[: left + shared])
        right_sketch = SKETCH.registers(elements[left:])
        estimates += [
            *SKETCH.similarity(
                left_sketch,
                left + shared,
                right_sketch[None],
                np.array([shared + right]),
            )
        ]
    jaccard = shared / (left + shared + right)
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.01) and min(
        estimates
    ) > SKETCH.lowest_estimate(jaccard)


def test_threshold_is_exact_and_matches_are_grouped_transitively(spark):
    words = generate_text(1, 200).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 60, 10)]
    boundary_texts = [
        generate_text(2, 104),
        generate_text(2, 79),
        generate_text(3, 104),
        generate_text(3, 78),
    ]
    short_texts = [
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    result = collect_sorted_by_id(
        find_near_duplicates(documents(spark, chain + boundary_texts + short_texts))
    )
    assert [row.component_id for row in result] == [0] * 6 + [6, 6, 8, 9] + [
        10,
        10,
        12,
        13,
        14,
        15,
        15,
    ]
    assert [row.n_shingles for row in result] == [100] * 6 + [100, 75, 100, 74] + [
        1
    ] * 7


def test_small_tiles_miss_no_matches_in_dense_clusters_near_threshold(
    spark, either_join
):
    rng = Random(3)
    texts = [
        apply_random_edits(generate_text(seed, 130), rng.randint(2, 5), rng)
        for seed in (1, 2)
        for _ in range(110)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(10, 90)
    ]
    result = collect_sorted_by_id(
        find_near_duplicates(
            documents(spark, texts), SimilarityRule(tile_shingles=6000)
        )
    )
    expected = reference_components(texts)
    assert [row.component_id for row in result] == expected and 20 < len(
        set(expected)
    ) < 200


@pytest.mark.parametrize(
    "own_words",
    [[50], [20], range(3, 40)],
    ids=["passage", "template", "uneven template"],
)
def test_documents_sharing_a_long_passage_are_compared_with_pivots_only(
    spark, monkeypatch, own_words
):
    monkeypatch.setattr(
        near_dedup,
        "_neighbourhoods",
        lambda _: pytest.fail("buckets were left undecided"),
    )
    texts = [
        f"{generate_text(1, 100)} own{seed} {generate_text(seed, Random(seed).choice(own_words))}"
        for seed in range(10, 310)
    ]
    assert [
        row.component_id
        for row in collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    ] == reference_components(texts)


def test_null_ids_sort_last_and_blank_texts_are_singletons(spark):
    duplicates = [(1, 1, True), (1, 1, True), (2, 1, False), (None, 1, False)]
    singletons = [
        (doc_id, doc_id, True) for doc_id in (1, None, None, 3, 4, 5, 6, 7, -8)
    ]
    assert row_multiset(
        find_near_duplicates(table(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "component_id",
        "kept",
    ) == row_multiset(duplicates + singletons)
