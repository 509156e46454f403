"""Expressions for monetary amounts and business rules for classifying fares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(16,2)"
TOTAL_TYPE = "decimal(26,2)"

# Business fare thresholds, in dollars. All bounds are exclusive.
OUTLIER_FARE = 100
ANOMALY_FARE = 200
HIGH_VALUE_MIN_FARE = 50
HIGH_VALUE_MAX_FARE = 500
PROFIT_RATE = 0.85


def format_currency(amount: Column) -> Column:
    """Round a dollar amount to cents, half away from zero. Return null for NaN or more than 16 digits.

    Rounding uses the shortest decimal representation of a double, so 1.005 becomes 1.01.
    """
    return amount.try_cast(AMOUNT_TYPE)


def clean_fare(amount: Column) -> Column:
    """Cast a dollar amount to double and round it to two decimal places, replacing null with 0."""
    return F.round(F.coalesce(amount.cast("double"), F.lit(0.0)), 2)


def cents_to_dollars(cents: Column, places: int = 2) -> Column:
    """Convert cents to decimal dollars, rounding half away from zero to ``places``. Return null beyond 16 digits."""
    return (cents.try_cast("decimal(24,4)") / 100).try_cast(f"decimal(16,{places})")


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def is_above(fare: Column, threshold: int) -> Column:
    """Return whether the fare is strictly above the threshold; false for a null fare."""
    return F.coalesce(fare > threshold, F.lit(False))


def is_high_value(
    fare: Column, low: int = HIGH_VALUE_MIN_FARE, high: int = HIGH_VALUE_MAX_FARE
) -> Column:
    """Return whether the fare is strictly between the bounds; false for a null fare."""
    return F.coalesce((fare > low) & (fare < high), F.lit(False))


def net_profit(fare: Column, rate: float = PROFIT_RATE) -> Column:
    """Return the fare multiplied by the profit rate, without rounding."""
    return fare.cast("double") * rate
