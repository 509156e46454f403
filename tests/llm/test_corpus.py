"""Tests for the column expressions and joins shared by the text operators."""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import functions as F

from flagfall.llm.corpus import BROADCAST_CONFIG_KEY, join_lookup
from flagfall.llm.text import (
    ascii_lower,
    contains_sorted,
    find_matches,
    prefix_sums,
    replace_spans,
    word_count,
)
from flagfall.session import create_local_df
from tests.llm import samples

TEXTS = [
    "",
    "7",
    "a1",
    "1a",
    "É𝔘 12 İ語 345\n6",
    "no digits",
    "\ufeff1\ufeff",
    "é1" * 20_000,
]


def evaluate(spark, expression) -> list:
    return [
        row.result
        for row in samples.collect_sorted_by_id(
            samples.documents(spark, TEXTS).withColumn("result", expression)
        )
    ]


def test_word_count_and_lowercasing_use_ascii_rules_only(spark):
    assert evaluate(spark, word_count(F.col("text"))) == [
        len(samples.split_words(text)) for text in TEXTS
    ]
    assert evaluate(spark, ascii_lower(F.col("text"))) == list(
        map(samples.ascii_lower, TEXTS)
    )


def test_prefix_sums_across_array_lengths(spark):
    arrays = create_local_df(
        spark,
        [(list(range(1, length)),) for length in range(2, 40)],
        "numbers array<int>",
    )
    for numbers, sums in arrays.withColumn(
        "sums", prefix_sums(F.col("numbers"))
    ).collect():
        assert sums == list(accumulate(numbers))


def test_binary_search_across_array_lengths(spark):
    cases = [
        (list(range(0, length, 2)), value)
        for length in range(20)
        for value in (None, *range(-1, 21))
    ]
    arrays = create_local_df(
        spark, [*cases, (None, 1)], "numbers array<int>, value int"
    )
    for numbers, value, found in arrays.select(
        "*", contains_sorted(F.col("numbers"), F.col("value"))
    ).collect():
        assert found == (value in (numbers or []))


def test_match_offsets_are_in_code_points(spark):
    matches = evaluate(spark, find_matches(F.col("text"), "[0-9]+"))
    assert matches == [
        [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        for text in TEXTS
    ]


def test_replace_spans_matches_regex_substitution(spark):
    with_spans = samples.documents(spark, TEXTS).withColumn(
        "spans", find_matches(F.col("text"), "[0-9]+", F.octet_length)
    )
    replaced = with_spans.withColumn(
        "text", replace_spans(F.col("text"), F.col("spans"), lambda span: F.lit("№"))
    )
    assert [row.text for row in samples.collect_sorted_by_id(replaced)] == [
        re.sub("[0-9]+", "№", text) for text in TEXTS
    ]


def test_join_lookup_chooses_broadcast_or_skew_join_by_uncompressed_size(spark, capsys):
    session = spark.newSession()
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "16k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed = session.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS k"
    )
    lookup = session.range(1000).selectExpr(
        "id AS k", "repeat('x', 1000) AS compressible"
    )
    for threshold, expected_join in (
        (2_000_000, "BroadcastHashJoin"),
        (500_000, "SortMergeJoin(skew=true)"),
    ):
        session.conf.set(BROADCAST_CONFIG_KEY, threshold)
        joined = join_lookup(skewed, lookup, "k").select("id")
        assert joined.toArrow().num_rows == 90_000
        joined.explain()
        assert expected_join in capsys.readouterr().out
