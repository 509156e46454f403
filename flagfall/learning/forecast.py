"""Week-ahead forecast of hourly pickups per location: recent demand level times weekly seasonality.

Most location-hours are too sparse to estimate directly, so each estimate is shrunk toward a prior
(the location's daily profile, the citywide weekly profile) whose weight falls as trip volume grows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_counts
from flagfall.functions.clock import (
    HOUR,
    floor_div,
    timestamp_ntz_literal,
    whole_units_between,
)

_HOURS_PER_WEEK = 168
_RECENT_WEEKS = 4
# All past weeks contribute to the seasonal profile, exponentially weighted with a 39-week half-life.
_WEEKLY_DECAY = 0.5 ** (1 / 39)
# Trip counts at which a location's daily profile, weekly profile and level have the same weight as their priors.
_DAY_PRIOR_TRIPS = 50
_WEEK_PRIOR_TRIPS = 5000
_LEVEL_PRIOR_TRIPS = 200
# Each hour's peak week is capped at this many standard deviations above the mean of its other weeks.
_SPIKE_DEVIATIONS = 5


def forecast_week(trips: DataFrame, start: datetime) -> DataFrame:
    """Return hourly forecast, baseline and actual trips for the week from ``start``, per location with history.

    The baseline is the mean of the same hour of the week over the previous four weeks. Trips at or
    after ``start`` contribute only to ``actual_trips``.
    """
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"a forecast starts on the hour, not at {start}")
    hour_of_week_window = Window.partitionBy("hour")
    location_window = Window.partitionBy("pickup_location_id")
    hour_of_day_window = Window.partitionBy("pickup_location_id", F.col("hour") % 24)
    grid = (
        _build_week_grid(trips, start)
        .withColumn("steady", F.least("recent", "usual"))
        .withColumns(
            {
                "city_usual": F.sum("usual").over(hour_of_week_window),
                "city_steady": F.sum("steady").over(hour_of_week_window),
            }
        )
    )

    location_trips = F.sum("usual").over(location_window)
    city_trips = F.sum("city_usual").over(location_window)
    city_hour_of_day_trips = F.sum("city_usual").over(hour_of_day_window)
    city_day_share = F.try_divide(city_hour_of_day_trips, city_trips)
    day_share = _smoothed_ratio(
        F.sum("usual").over(hour_of_day_window),
        location_trips,
        city_day_share,
        _DAY_PRIOR_TRIPS,
    )
    weekday_share = F.try_divide("city_usual", city_hour_of_day_trips)
    week_share = _smoothed_ratio(
        F.col("usual"), location_trips, day_share * weekday_share, _WEEK_PRIOR_TRIPS
    )

    expected_recent_trips = F.sum("city_steady").over(location_window) * F.try_divide(
        location_trips, city_trips
    )
    trend = _smoothed_ratio(
        F.sum("steady").over(location_window),
        expected_recent_trips,
        F.lit(1.0),
        _LEVEL_PRIOR_TRIPS,
    )
    return grid.select(
        "pickup_location_id",
        F.timestamp_add("HOUR", "hour", timestamp_ntz_literal(start)).alias(
            "hour_start"
        ),
        F.col("actual").alias("actual_trips"),
        (F.col("recent") / _RECENT_WEEKS).alias("baseline_trips"),
        F.zeroifnull(expected_recent_trips / _RECENT_WEEKS * trend * week_share).alias(
            "forecast_trips"
        ),
    )


def _smoothed_ratio(
    numerator: Column, denominator: Column, prior: Column, prior_trips: int
) -> Column:
    """Return ``numerator / denominator`` shrunk toward ``prior``, using ``prior_trips`` as the pseudocount."""
    return (numerator + prior * prior_trips) / (denominator + prior_trips)


def _build_week_grid(trips: DataFrame, start: datetime) -> DataFrame:
    """Build a dense 168-hour grid of ``actual``, ``recent`` and ``usual`` trips for each location with history."""
    hour_offset = whole_units_between(
        timestamp_ntz_literal(start), F.col("pickup_datetime"), HOUR
    )
    week, count = F.col("week"), F.col("count")
    weekly_counts = (
        trips.filter(
            F.col("pickup_location_id").isNotNull() & (hour_offset < _HOURS_PER_WEEK)
        )
        .groupBy(
            "pickup_location_id",
            F.pmod(hour_offset, F.lit(_HOURS_PER_WEEK)).alias("hour"),
            floor_div(hour_offset, _HOURS_PER_WEEK).alias("week"),
        )
        .count()
    )

    weight = F.when(week < 0, F.pow(_WEEKLY_DECAY, -1 - week)).otherwise(0.0)
    peak_week = F.max(
        F.struct((weight * count).alias("weighted"), weight.alias("weight"), count)
    )
    peak_count = peak_week["count"]
    peak_weight = peak_week["weight"]
    other_trips = F.sum(weight * count) - peak_week["weighted"]
    other_weight = 1 / (1 - _WEEKLY_DECAY) - peak_weight
    mean = other_trips / other_weight
    mean_square = (
        F.sum(weight * count * count) - peak_weight * peak_count * peak_count
    ) / other_weight
    variance = F.greatest(mean_square - mean * mean, F.lit(1.0))
    metrics = {
        "actual": sum_counts(count, week == 0),
        "recent": sum_counts(count, week.between(-_RECENT_WEEKS, -1)),
        "usual": other_trips
        + peak_weight
        * F.least(peak_count, mean + _SPIKE_DEVIATIONS * F.sqrt(variance)),
    }
    hourly_metrics = weekly_counts.groupBy("pickup_location_id", "hour").agg(
        F.struct(*[metric.alias(name) for name, metric in metrics.items()]).alias(
            "figures"
        ),
        F.min(week).alias("week"),
    )
    return (
        hourly_metrics.groupBy("pickup_location_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "figures"))).alias(
                "hours"
            ),
            F.min(week).alias("week"),
        )
        .filter(week < 0)
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(_HOURS_PER_WEEK - 1))),
        )
        .withColumns(
            {
                name: F.zeroifnull(F.try_element_at("hours", "hour")[name])
                for name in metrics
            }
        )
        .select("pickup_location_id", "hour", *metrics)
    )
