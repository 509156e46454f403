"""Tests for column expressions, checked against hand-computed values or a pure Python reference."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from math import inf, isnan, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.functions import aggregates, clock, money, text
from flagfall.session import create_local_df
from tests.samples import at

few_batches = settings(max_examples=5, deadline=None, database=None, derandomize=True)
times = st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1))


def apply_to_values(spark, column_fn, data_type, values):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .select(column_fn(F.col("x")))
        .collect()
    ]


def to_decimals(*values):
    return [None if value is None else Decimal(value) for value in values]


def test_format_currency_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    amounts = [1.005, -10.125, 0.004, 99999999999999.0, 1e14, nan, inf, None]
    expected = to_decimals(
        "1.01", "-10.13", "0.00", "99999999999999.00", None, None, None, None
    )
    assert apply_to_values(spark, money.format_currency, "double", amounts) == expected


@few_batches
@given(
    st.lists(
        st.floats(-1e13, 1e13) | st.integers(-(10**9), 10**9).map(lambda n: n / 1000),
        min_size=50,
    )
)
def test_format_currency_rounds_using_shortest_decimal_representation(spark, amounts):
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert apply_to_values(spark, money.format_currency, "double", amounts) == expected


def test_clean_fare_fills_nulls_and_is_idempotent(spark):
    *cleaned, nan_result = apply_to_values(
        spark, money.clean_fare, "double", [None, 1.005, -10.125, -inf, nan]
    )
    assert cleaned == [0.0, 1.01, -10.13, -inf] and isnan(nan_result)
    assert apply_to_values(spark, money.clean_fare, "double", cleaned) == cleaned


def test_cents_to_dollars_returns_exact_decimals(spark):
    cents = [1250, -1250, 1, 10**16 - 1, 10**16, None]
    assert apply_to_values(
        spark, money.cents_to_dollars, "bigint", cents
    ) == to_decimals("12.50", "-12.50", "0.01", "99999999999999.99", None, None)
    assert apply_to_values(
        spark, lambda x: money.cents_to_dollars(x, 0), "bigint", cents[:3]
    ) == to_decimals("13", "-13", "0")


def test_fare_bounds_are_exclusive_and_null_fares_are_not_flagged(spark):
    fares = to_decimals("50.00", "50.01", "499.99", "500.00", None)
    assert apply_to_values(spark, money.is_high_value, money.AMOUNT_TYPE, fares) == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert apply_to_values(
        spark, lambda x: money.is_above(x, 50), money.AMOUNT_TYPE, fares
    ) == [False, True, True, True, False]


def test_revenue_per_trip_includes_null_fares_in_denominator(spark):
    fares = to_decimals("10.00", "0.02", None, None)
    assert apply_to_values(
        spark, aggregates.revenue_per_trip, money.AMOUNT_TYPE, fares
    ) == to_decimals("2.51")
    assert apply_to_values(
        spark, aggregates.count_flagged, "boolean", [True, False, None, True]
    ) == [2]


@few_batches
@given(st.lists(times, min_size=30))
def test_timestamp_parts_match_python_datetime(spark, timestamps):
    timestamps = [
        *timestamps,
        at("2024-03-10 02:30:00"),
        at("2024-11-03 01:30:00.100"),
        at("1969-12-31 23:59:59.999"),
    ]
    extractors = (
        clock.millisecond_text,
        clock.pickup_hour,
        clock.day_of_week,
        clock.report_month,
        clock.hour_start,
    )
    assert apply_to_values(
        spark,
        lambda x: F.struct(*[extract(x) for extract in extractors]),
        "timestamp_ntz",
        timestamps,
    ) == [
        (
            timestamp.isoformat(" ", "milliseconds"),
            timestamp.hour,
            clock.WEEKDAYS[timestamp.weekday()],
            datetime(timestamp.year, timestamp.month, 1),
            timestamp.replace(minute=0, second=0, microsecond=0),
        )
        for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2024-01-01 10:00:59", "2024-01-01 10:01:00", 1),
        ("2024-01-01 10:00:00", "2024-01-01 10:00:59.999", 0),
        ("2024-01-01 10:05:00", "2024-01-01 10:00:01", -5),
        ("2024-03-10 01:30:00", "2024-03-10 03:30:00", 120),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1),
        ("2024-01-01 10:00:00", None, None),
    ],
)
def test_duration_counts_minute_boundaries(spark, start, end, minutes):
    start_col = clock.timestamp_ntz_literal(at(start))
    assert apply_to_values(
        spark,
        lambda x: clock.duration_minutes(start_col, x),
        "timestamp_ntz",
        [at(end)],
    ) == [minutes]


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="no zone"):
        clock.timestamp_ntz_literal(
            datetime(2024, 1, 1, tzinfo=timezone(timedelta(hours=1)))
        )


def test_surrogate_key_hashes_columns_as_strings(spark):
    rows = [
        (1, at("2024-01-01 10:00:59")),
        (2, at("2024-03-10 02:30:00.12")),
        (None, None),
    ]
    keys_df = create_local_df(spark, rows, "a bigint, b timestamp_ntz").select(
        text.surrogate_key(F.col("a"), F.col("b"))
    )
    hash_inputs = [
        "1-2024-01-01 10:00:59.000",
        "2-2024-03-10 02:30:00.120",
        f"{text.KEY_NULL_TEXT}-{text.KEY_NULL_TEXT}",
    ]
    assert [row[0] for row in keys_df.collect()] == [
        hashlib.md5(value.encode()).hexdigest() for value in hash_inputs
    ]


def test_row_hash_distinguishes_null_positions(spark):
    df = create_local_df(spark, [(None, 1), (1, None), (None, None)], "a int, b int")
    assert df.select(text.row_hash("a", "b")).distinct().count() == 3


def test_label_helpers_fill_nulls_and_uppercase_only_ascii(spark):
    assert apply_to_values(spark, text.or_unknown, "string", [None, "", "N/A"]) == [
        "Unknown",
        "",
        "N/A",
    ]
    assert apply_to_values(spark, text.ascii_upper, "string", ["bé1ß"]) == ["Bé1ß"]
