"""Tests for the generic DataFrame operators against brute-force results on small inputs."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import timedelta
from math import nan
from random import Random

import pytest

from flagfall.operators import dedup, inspection, merge
from flagfall.operators.quantiles import exact_percentiles
from flagfall.operators.sampling import stratified_sample
from flagfall.operators.spells import merge_sessions, build_partial_sessions
from flagfall.session import create_local_df
from tests.samples import at, row_multiset

JANUARY, FEBRUARY, MARCH = (at(f"2024-0{month}-01") for month in (1, 2, 3))


def test_keep_first_treats_null_keys_as_equal_and_sorts_nulls_last(spark):
    rows = [
        (None, 2.0),
        (None, 1.0),
        (1, None),
        (1, nan),
        (1, 5.0),
        (2, None),
        (2, None),
    ]
    deduped_df = dedup.keep_first(
        create_local_df(spark, rows, "k int, v double"), ["k"], ["v"]
    )
    assert row_multiset(deduped_df) == row_multiset([(None, 1.0), (1, 5.0), (2, None)])


def test_dedup_latest_keeps_latest_row_and_breaks_ties_by_lowest_value(spark):
    rows = [(1, JANUARY, 1), (1, MARCH, 9), (1, MARCH, 8), (1, None, 0), (2, None, 3)]
    deduped_df = dedup.dedup_latest(
        create_local_df(spark, rows, "k int, t timestamp_ntz, v int"), ["k"], "t", ["v"]
    )
    assert row_multiset(deduped_df) == row_multiset([(1, MARCH, 8), (2, None, 3)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_mark_first_keeps_all_rows_and_marks_one_per_key(spark, partitions):
    rows = [
        (key, value, note)
        for key in (None, 1)
        for value in (None, 3, 3, 4)
        for note in "ba"
    ]
    repartitioned_df = create_local_df(
        spark, rows, "k int, v int, note string"
    ).repartition(partitions)
    marked_df = dedup.mark_first(repartitioned_df, ["k"], ["v"], "first")
    assert row_multiset(marked_df, "k", "v", "note") == row_multiset(rows)
    assert row_multiset(marked_df.filter("first"), "k", "v", "note") == row_multiset(
        [(None, 3, "a"), (1, 3, "a")]
    )


SNAPSHOTS = [
    *[(JANUARY, key, "old", "x") for key in (1, 2, 3, 4)],
    *[(FEBRUARY, 1, "new", "x")] * 2,
    (FEBRUARY, 2, "old", "untracked change"),
    (FEBRUARY, 3, None, "x"),
    (FEBRUARY, 5, None, "x"),
    (MARCH, 1, "old", "y"),
    (MARCH, 3, None, "y"),
]
VERSIONS = [
    (1, "old", "x", JANUARY, FEBRUARY),
    (1, "new", "x", FEBRUARY, MARCH),
    (1, "old", "y", MARCH, None),
    (2, "old", "x", JANUARY, None),
    (3, "old", "x", JANUARY, FEBRUARY),
    (3, None, "x", FEBRUARY, None),
    (4, "old", "x", JANUARY, None),
    (5, None, "x", FEBRUARY, None),
]


def test_inspection_counts_and_previews_rows(spark):
    df = create_local_df(
        spark, [(3, None), (3, None), (1, "a"), (2, "b")], "k int, v string"
    )
    assert row_multiset(inspection.row_count(df)) == row_multiset([(4,)])
    assert row_multiset(inspection.count_row_occurrences(df)) == row_multiset(
        [(3, None, 2), (1, "a", 1), (2, "b", 1)]
    )
    assert row_multiset(inspection.preview(df, 2, ["k"])) == row_multiset(
        [(1, "a", 4), (2, "b", 4)]
    )


def test_diff_tables_distinguishes_null_values_from_missing_rows(spark):
    old_df = create_local_df(
        spark, [(1, None, None), (2, 1, None), (3, None, None)], "k int, a int, b int"
    )
    new_df = create_local_df(
        spark, [(1, None, None), (2, None, 5), (4, None, None)], "k int, a int, b int"
    )
    assert row_multiset(
        inspection.diff_tables(old_df, new_df, "k", ["a", "b"]),
        "k",
        "change",
        "changed_columns",
    ) == row_multiset([(2, "changed", "a,b"), (3, "removed", None), (4, "added", None)])


def test_filter_new_rows_uses_null_safe_equality(spark):
    batch_df = create_local_df(spark, [(None, 1), (None, 2), (1, None)], "a int, b int")
    existing_df = create_local_df(spark, [(None, 1), (None, 1), (1, 1)], "a int, b int")
    assert row_multiset(
        merge.filter_new_rows(batch_df, existing_df, ["a", "b"])
    ) == row_multiset([(None, 2), (1, None)])


def test_exact_percentiles_match_nearest_rank(spark):
    rng = Random(1)
    rows = [
        (rng.choice([None, 1, 1, 2]), rng.choice([None, *range(-5, 30)]))
        for _ in range(400)
    ] + [(3, 7)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    assert row_multiset(
        exact_percentiles(
            create_local_df(spark, rows, "k int, v int"), ["k"], "v", percentiles
        )
    ) == row_multiset(
        (
            key,
            len(values),
            *[
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ],
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize("range_digits", [1, 3])
def test_stratified_sample_selects_lowest_digests_per_stratum(spark, range_digits):
    sizes = {None: 1, "a": 10, "b": 11, "c": 500}
    quotas = {None: 1, "a": 1, "b": 2, "c": 50}
    digests = {
        key: [hashlib.md5(f"{key}{n}".encode()).hexdigest() for n in range(sizes[key])]
        for key in sizes
    }
    df = create_local_df(
        spark,
        [(key, digest) for key in sizes for digest in digests[key]],
        "k string, id string",
    )
    assert row_multiset(
        stratified_sample(df, ["k"], "id", 10, range_digits)
    ) == row_multiset(
        (key, digest, sizes[key] / quota)
        for key, quota in quotas.items()
        for digest in sorted(digests[key])[:quota]
    )


def test_session_splits_only_when_gap_exceeds_threshold(spark):
    max_gap = timedelta(minutes=15)
    times = [
        JANUARY + timedelta(seconds=seconds)
        for seconds in (-1, -1, 899, 1799, 2699.001)
    ]
    events_df = create_local_df(
        spark, [*[(1, time) for time in times], (2, JANUARY)], "k int, t timestamp_ntz"
    )
    assert row_multiset(
        merge_sessions(
            build_partial_sessions(events_df, "k", "t", max_gap), "k", max_gap
        )
    ) == row_multiset(
        [
            (1, times[0], times[3], 4),
            (1, times[4], times[4], 1),
            (2, JANUARY, JANUARY, 1),
        ]
    )
