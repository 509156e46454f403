"""Anomaly scoring that compares each trip with similar trips instead of one citywide fare threshold.

Each measure is compared with a conditional baseline: distance given route, duration given distance
and time of day, fare given distance and duration, tip given payment type, and destination given
origin. Baselines use medians and deciles, which are robust to outliers. The input is staged trips
with ``trip_distance`` and ``payment_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import MINUTE, to_micros, micros_between
from flagfall.functions.money import is_finite
from flagfall.operators.quantiles import exact_percentiles
from flagfall.plans.trips import ROUTE_COLUMNS
from flagfall.session import materialize

# Each baseline is defined by a measure and two grouping columns.
_BASELINE_SPECS = {
    "distance": ("miles", *ROUTE_COLUMNS),
    "duration": ("minutes", "distance_band", "time_of_day"),
    "metered_fare": ("fare", "distance_band", "duration_band"),
    "route_fare": ("fare", *ROUTE_COLUMNS),
    "tip": ("tip", "payment_type", "time_of_day"),
}
_PERCENTILES = {"low": 10, "median": 50, "high": 90}
# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816
# Measures are log-scaled in steps of about 1%. Spread has a floor so low-variance groups are not oversensitive.
_LOG_SCALE_STEPS = 100
_MIN_SPREAD_STEPS = 10.0
_BAND_STEPS = 20
# Number of other trips in a group at which its baseline and the global baseline have equal weight.
_PRIOR_TRIPS = 3


def score_anomalies(trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return each trip's deviations, in standard deviations, and their Euclidean norm as ``anomaly_score``.

    ``main_reason`` names the largest deviation, and ``is_anomaly`` flags scores above ``threshold``.
    The default gives a false positive rate of about 1 in 7,000 trips. A missing measure has a null
    deviation and does not contribute to the score.
    """
    measures = materialize(_compute_measures(trips))
    with_deviations = _with_deviations(measures).join(
        materialize(_route_rarity(measures)), list(ROUTE_COLUMNS), "left"
    )
    # Flat fares deviate from the metered baseline but not the route's, so discount them by the route's weight.
    metered_deviation = F.col("metered_fare_deviation")
    deviations = {
        "fare": _shrink_toward_prior(
            F.least(metered_deviation, "route_fare_deviation"),
            metered_deviation,
            F.col("route_fare_trust"),
        ),
        "tip": F.col("tip_deviation"),
        "distance": F.col("distance_deviation"),
        "duration": F.col("duration_deviation"),
        "route": F.col("route_deviation"),
    }
    max_deviation = F.greatest(*deviations.values())
    reason = F.coalesce(
        *[
            F.when(deviation == max_deviation, name)
            for name, deviation in deviations.items()
        ]
    )
    score = F.sqrt(
        sum(F.zeroifnull(deviation * deviation) for deviation in deviations.values())
    )
    return with_deviations.select(
        "trip_id",
        score.alias("anomaly_score"),
        reason.alias("main_reason"),
        *[
            deviation.alias(f"{name}_deviation")
            for name, deviation in deviations.items()
        ],
        (score > threshold).alias("is_anomaly"),
    )


def _compute_measures(trips: DataFrame) -> DataFrame:
    """Compute the measures on a signed log scale, along with the grouping columns for their baselines."""

    def to_log_scale(value: Column) -> Column:
        return F.when(
            is_finite(value),
            F.rint(F.signum(value) * F.log1p(F.abs(value)) * _LOG_SCALE_STEPS),
        ).cast("bigint")

    fare = F.col("fare_usd").cast("double")
    measures = {
        "miles": F.col("trip_distance"),
        "minutes": micros_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
        / to_micros(MINUTE),
        "fare": fare,
        "tip": F.col("tip_amount") / (F.abs(fare) + 1),
    }
    bands = {"distance_band": "miles", "duration_band": "minutes"}
    return trips.select(
        "trip_id",
        *ROUTE_COLUMNS,
        F.col("payment_type").cast("bigint"),
        F.floor(F.col("pickup_hour") / 3).alias("time_of_day"),
        *[to_log_scale(value).alias(name) for name, value in measures.items()],
    ).withColumns(
        {band: F.floor(F.col(measure) / _BAND_STEPS) for band, measure in bands.items()}
    )


def _with_deviations(measures: DataFrame) -> DataFrame:
    """Add ``{baseline}_deviation`` and ``{baseline}_trust``, shrinking small groups toward the global baseline."""
    field_names = ("value", "first", "second")

    def build_observation(baseline: str) -> Column:
        fields = [
            F.col(column).alias(name)
            for column, name in zip(_BASELINE_SPECS[baseline], field_names, strict=True)
        ]
        return F.struct(F.lit(baseline).alias("norm"), *fields)

    observations = measures.select(
        F.inline(F.array(*map(build_observation, _BASELINE_SPECS)))
    )
    histogram = materialize(observations.groupBy("norm", *field_names).count())
    # Estimate spread from the decile closer to the median, so a second mode on one side does not inflate it.
    min_decile_gap = F.least(
        F.col("high") - F.col("median"), F.col("median") - F.col("low")
    )
    spread = F.greatest(min_decile_gap / _P90_Z_SCORE, F.lit(_MIN_SPREAD_STEPS)).alias(
        "spread"
    )
    global_percentiles = exact_percentiles(
        histogram, ["norm"], "value", _PERCENTILES, weight="count"
    )
    global_stats = {
        baseline: stats
        for baseline, *stats in global_percentiles.select(
            "norm", "median", spread
        ).collect()
    }
    group_percentiles = exact_percentiles(
        histogram.dropna(),
        ["norm", "first", "second"],
        "value",
        _PERCENTILES,
        weight="count",
    )
    group_weight = (
        (F.col("value_count") - 1) / (F.col("value_count") - 1 + _PRIOR_TRIPS)
    ).alias("trust")
    group_stats = materialize(
        group_percentiles.select(
            "norm", "first", "second", "median", spread, group_weight
        )
    )

    for baseline, (measure, *group_columns) in _BASELINE_SPECS.items():
        baseline_stats = (
            group_stats.filter(F.col("norm") == baseline)
            .drop("norm")
            .toDF(*group_columns, "median", "spread", "trust")
        )
        global_median, global_spread = map(
            F.lit, global_stats.get(baseline, (None, None))
        )
        median = _shrink_toward_prior(F.col("median"), global_median, F.col("trust"))
        deviation = F.abs(F.col(measure) - median) / _shrink_toward_prior(
            F.col("spread"), global_spread, F.col("trust")
        )
        new_columns = [
            deviation.alias(f"{baseline}_deviation"),
            F.col("trust").alias(f"{baseline}_trust"),
        ]
        measures = measures.join(baseline_stats, group_columns, "left").select(
            *measures.columns, *new_columns
        )
    return measures


def _shrink_toward_prior(estimate: Column, prior: Column, weight: Column) -> Column:
    return prior + F.zeroifnull(weight * (estimate - prior))


def _route_rarity(measures: DataFrame) -> DataFrame:
    """Compute each route's deviation from the fraction of its origin's trips on routes at least as rare."""
    origin_window = Window.partitionBy("pickup_location_id")
    tail_probability = F.sum("count").over(origin_window.orderBy("count")) / F.sum(
        "count"
    ).over(origin_window)
    route_counts = (
        measures.select(*ROUTE_COLUMNS).dropna().groupBy(*ROUTE_COLUMNS).count()
    )
    return route_counts.select(
        *ROUTE_COLUMNS,
        F.sqrt(2 * F.abs(F.log(tail_probability))).alias("route_deviation"),
    )
