"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these values through the session time
zone, which shifts any that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"a wall-clock time has no zone, but got {timestamp}")
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(time: Column) -> Column:
    return micros_between(timestamp_ntz_literal(EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(EPOCH))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in whole units, rounded down."""
    return floor_div(micros_between(start, end), to_micros(unit))


def time_bucket(time: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the Unix epoch."""
    return floor_div(epoch_micros(time), to_micros(bucket_width))


def hour_start(time: Column) -> Column:
    return from_epoch_micros(time_bucket(time, HOUR) * to_micros(HOUR))


def report_month(time: Column) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return F.trunc(time.cast("date"), "month").cast("timestamp_ntz")


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index that can be compared and subtracted across year boundaries."""
    return year * 12 + month


def month_index_of(time: Column) -> Column:
    return month_index(F.year(time), F.month(time))


def pickup_hour(time: Column) -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.hour(time)


def day_of_week(time: Column) -> Column:
    """Return the weekday, 'Mon' to 'Sun'. Avoids Spark's ``dayname``, which builds a formatter for every row."""
    return F.elt(F.weekday(time) + 1, *map(F.lit, WEEKDAYS))


def duration_minutes(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1. Negative if the timestamps are reversed."""
    return time_bucket(end, MINUTE) - time_bucket(start, MINUTE)


def millisecond_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    # Casting to string drops trailing zeros. Pad as binary, which is cheaper than padding a string.
    padded = F.rpad(
        time.cast("string").cast("binary"), len("yyyy-MM-dd HH:mm:ss.SSS"), F.lit(b"0")
    )
    return F.overlay(padded, F.lit(b"."), len("yyyy-MM-dd HH:mm:ss.")).cast("string")
