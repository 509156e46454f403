"""Tests for the data quality checks, with a passing and a failing case for each."""

from __future__ import annotations

from datetime import timedelta
from math import nan

import pytest
from pyspark.sql import functions as F

from flagfall.quality import audits, checks
from flagfall.session import create_local_df
from flagfall.sources.tables import FILE_COLUMNS
from tests.samples import at, row_multiset, records, make_trip


@pytest.fixture
def rows(spark):
    values = [
        (1, "a", nan, None),
        (2, "a", None, None),
        (3, None, None, None),
        (4, None, None, None),
    ]
    return create_local_df(
        spark, values, "id int, name string, amount double, empty int"
    )


def test_unique_ignores_nulls(rows):
    assert checks.check_unique(rows, "id").isEmpty()
    assert row_multiset(checks.check_unique(rows, "name")) == row_multiset([("a", 2)])


def test_not_null_reports_one_violation_per_null_value(rows):
    violations_df = checks.check_not_null(rows.filter("id < 4"), "id", "name", "amount")
    assert row_multiset(violations_df, "id", "column_name") == row_multiset(
        [(2, "amount"), (3, "name"), (3, "amount")]
    )


def test_at_least_one_treats_nan_as_non_null_and_fails_on_empty_table(rows):
    assert row_multiset(
        checks.check_at_least_one(rows, "amount", "empty"), "column_name"
    ) == row_multiset([("empty",)])
    assert row_multiset(
        checks.check_at_least_one(rows.limit(0), "id"), "column_name"
    ) == row_multiset([("id",)])
    assert row_multiset(
        checks.count_non_nulls(rows.limit(0), ["id"], by=["name"])
    ) == row_multiset([(None, "id", 0, 0, False)])


def test_relationship_reports_orphans_and_ignores_null_foreign_keys(rows):
    assert row_multiset(
        checks.check_relationship(rows, "id", rows.filter("id > 1"), "id"), "id"
    ) == row_multiset([(1,)])
    assert checks.check_relationship(rows, "empty", rows, "id").isEmpty()


@pytest.mark.parametrize(
    ("times", "age", "is_stale"),
    [
        (["2024-01-01 00:00:00", "2041-01-01", None], 86400, False),
        (["2023-12-31 23:59:59.001"], 86400, False),
        (["2023-12-31 23:59:59", "2041-01-01"], 86401, True),
        ([], None, True),
    ],
)
def test_freshness_ignores_future_timestamps(spark, times, age, is_stale):
    df = create_local_df(spark, zip(map(at, times)), "t timestamp_ntz")
    report = checks.compute_freshness(
        df, "t", at("2024-01-02"), timedelta(days=1)
    ).first()
    assert (report.age_seconds, report.is_stale) == (age, is_stale)


def test_enforce_data_tests_reports_failed_tests(rows):
    tests = {
        "id_unique": lambda df: checks.check_unique(df, "id"),
        "named": lambda df: checks.check_not_null(df, "name"),
    }
    with pytest.raises(checks.DataTestError) as exc_info:
        checks.enforce_data_tests(rows, tests)
    assert exc_info.value.failures == {"named": 2}


def test_fare_drift_flags_file_in_cents_and_is_null_after_missing_month(spark):
    scales = {"2023-11-01": 1, "2023-12-01": 1, "2024-01-01": 100, "2024-03-01": 1}
    trips = [
        make_trip(month, fare=float(fare * scale))
        for month, scale in scales.items()
        for fare in range(3, 60)
    ]
    drift_df = audits.compute_fare_drift(
        records(spark, trips, *FILE_COLUMNS)
    ).withColumn("is_known", F.isnotnull("drift"))
    assert row_multiset(
        drift_df, *FILE_COLUMNS, "is_known", "has_shifted"
    ) == row_multiset(
        [
            (2023, 11, False, False),
            (2023, 12, True, False),
            (2024, 1, True, True),
            (2024, 3, False, False),
        ]
    )
