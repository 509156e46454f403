"""Trip duration model: a regression on distance, with multiplicative time-of-day and route effects.

The input is staged trips with ``trip_distance``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.learning.saved_model import (
    SavedModel,
    daily_fourier_terms,
    feature_vector,
    is_weekend,
    require_examples,
)
from flagfall.plans.enrichment import trip_duration_minutes
from flagfall.plans.trips import ROUTE_COLUMNS
from flagfall.session import checkpoint

_MAX_DURATION_MINUTES = 180
# Shrinkage strength: a route's effect gets half weight at this many trips.
_ROUTE_PRIOR_TRIPS = 20
# Each grid cell spans about 5% in distance and 15 minutes in time of day.
_GRID_STEPS = {"log_miles": 20, "clock_hour": 4}


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` and keep trips with a plausible distance and duration."""
    miles = F.col("trip_distance")
    with_duration = trips.withColumn("duration_minutes", trip_duration_minutes())
    return with_duration.filter(
        (miles > 0)
        & (miles < 100)
        & F.col("duration_minutes").between(1, _MAX_DURATION_MINUTES)
    )


def fit(trips: DataFrame, cutoff: datetime, path: str) -> None:
    """Train on valid trips picked up before ``cutoff`` and save the model.

    The regression is fitted to the cell means of a fixed grid, so its input size is bounded
    regardless of trip volume.
    """
    training_trips = filter_valid_trips(trips).filter(
        F.col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    )
    examples = _with_derived_columns(training_trips).withColumn(
        "label", F.log("duration_minutes")
    )
    grid_columns = [
        (F.rint(F.col(name) * steps) / steps).alias(name)
        for name, steps in _GRID_STEPS.items()
    ]
    cell_means = checkpoint(
        examples.groupBy(*grid_columns, "weekend").agg(
            F.avg("label").alias("label"), F.count("*").alias("n")
        )
    )
    require_examples(cell_means)
    model = LinearRegression(solver="normal", regParam=1e-4, weightCol="n").fit(
        _with_features(cell_means)
    )
    smoothed_residual = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + _ROUTE_PRIOR_TRIPS
    )
    route_effects = (
        model.transform(_with_features(examples))
        .groupBy(*ROUTE_COLUMNS)
        .agg(smoothed_residual.alias("route_delay"))
    )
    SavedModel(model, route_effects).save(path)


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_minutes`` using the saved model. Trips must have a pickup time and a positive distance."""
    saved = SavedModel.load(trips.sparkSession, path, LinearRegressionModel)
    predictions = saved.model.transform(_with_features(_with_derived_columns(trips)))
    minutes = F.least(
        F.exp(F.col("prediction") + F.zeroifnull("route_delay")),
        F.lit(float(_MAX_DURATION_MINUTES)),
    )
    return predictions.join(saved.table, list(ROUTE_COLUMNS), "left").select(
        *trips.columns, minutes.alias("predicted_minutes")
    )


def _with_derived_columns(trips: DataFrame) -> DataFrame:
    pickup = F.col("pickup_datetime")
    hour = F.hour(pickup) + F.minute(pickup) / 60
    return trips.withColumns(
        {
            "log_miles": F.log("trip_distance"),
            "clock_hour": hour,
            "weekend": is_weekend(pickup),
        }
    )


def _with_features(df: DataFrame) -> DataFrame:
    log_miles = F.col("log_miles")
    features = [
        log_miles,
        log_miles * log_miles,
        F.col("weekend"),
        *daily_fourier_terms(F.col("clock_hour"), 4),
    ]
    return df.withColumn("features", feature_vector(features))
