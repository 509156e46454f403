"""Tests for source mixing: target sizes, sampling rates and the resulting document copies."""

from __future__ import annotations

import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from flagfall.llm.corpus import read_documents
from flagfall.llm.mixing import cyclic_weights, mix_sources, named_weights
from flagfall.llm.queries import source_mix
from tests.llm.samples import table, split_words
from tests.samples import row_multiset


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total by weight, capping each source at three times its size and redistributing the excess."""
    capped: dict = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[name] for name in sizes if name not in capped)
        shares = {
            name: remaining * weights[name] / total_weight
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name, share in shares.items()
            if share > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, either_join):
    sizes = {"B": 10, "a": 95, "b": 1000, "c": 0, "é": 400, None: 30}
    docs = table(
        spark,
        [
            (doc_id, "w " * size or None, name)
            for doc_id, (name, size) in enumerate(sizes.items())
        ],
    )
    mix = mix_sources(docs, cyclic_weights([5, 2, 1]), keep_unused=True)
    expected = reference_targets(sizes, dict(zip(sizes, cycle([5, 2, 1]))))
    assert dict(mix.select("source", "target").collect()) == pytest.approx(expected)
    assert row_multiset(
        mix.filter("source IN ('B', 'c')"), "source", "copy"
    ) == row_multiset([("B", 1), ("B", 2), ("B", 3), ("c", None)])


def test_copies_follow_sampling_rate_and_depend_on_seed_not_partitioning(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'one two' AS text", "array('a', 'b', 'c')[id % 3] AS source"
    )
    weight = named_weights({"a": 3, "b": 1})
    copies = row_multiset(mix_sources(docs, weight), "source", "doc_id")
    assert {(source, count) for (source, _), count in copies.items()} == {
        ("a", 2),
        ("a", 3),
        ("b", 1),
    }
    assert Counter(source for source, _ in copies.elements()) == pytest.approx(
        {"a": 6750, "b": 2250}, abs=100
    )
    assert (
        row_multiset(mix_sources(docs.repartition(5), weight), "source", "doc_id")
        == copies
    )
    assert row_multiset(mix_sources(docs, weight, seed=1), "source", "doc_id") != copies


def test_trials_reduce_target_error_for_small_skewed_sources_without_length_bias(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'' AS text", "string(id DIV 40) AS source"
    )

    def run_mix(**options):
        return mix_sources(
            docs,
            F.lit(1),
            budget=0.3,
            size=F.pow(F.col("doc_id") % 40 + 1, 2),
            **options,
        )

    def max_relative_error(mixed) -> float:
        sums = mixed.groupBy("source", "target").sum("size").collect()
        return max(abs(sampled_size / target - 1) for _, target, sampled_size in sums)

    balanced = run_mix()
    assert (
        max_relative_error(balanced) < 0.05
        and max_relative_error(run_mix(trials=1)) > 0.5
    )
    counts_by_length = (
        balanced.groupBy(F.floor(F.col("doc_id") % 40 / 10)).count().collect()
    )
    assert [count / 2000 for _, count in counts_by_length] == pytest.approx(
        [0.3] * 4, abs=0.03
    )


def test_accepts_custom_size_column_and_caps_unreachable_budget_at_max_rate(spark):
    docs = table(spark, [(10, "", "a"), (None, "", "a"), (30, "", "b")])
    mix = mix_sources(docs, F.lit(1), budget=5, max_rate=2, size=F.col("doc_id"))
    assert row_multiset(mix, "size", "source_size", "target") == row_multiset(
        [(10, 10, 20), (0, 10, 20), (30, 30, 60)] * 2
    )


def test_source_mix_approximates_targets_on_documents_table(spark, medium_tables):
    sizes = Counter()
    for row in read_documents(spark, medium_tables).collect():
        sizes[row.source] += len(split_words(row.text))
    targets = reference_targets(sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))))
    rows = source_mix(spark, medium_tables).collect()
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            sum(row.size for row in source_rows)
            == sizes[source]
            == source_rows[0].source_size
        )
        assert source_rows[0].target == pytest.approx(target) and all(
            row.taken <= 3 * row.size for row in source_rows
        )
        error = abs(sum(row.taken for row in source_rows) - target)
        assert (
            error < 2 * math.hypot(*(row.size for row in source_rows))
            and error < 0.05 * target
        )
