"""Predict the probability that a trip is high value, using features available at pickup."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_counts
from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.functions.money import is_high_value
from flagfall.learning.saved_model import (
    SavedModel,
    daily_fourier_terms,
    feature_vector,
    is_weekend,
    require_examples,
)
from flagfall.session import checkpoint

# Smoothing strength: at this many trips, a location's observed rate and the prior have equal weight.
_LOCATION_PRIOR_TRIPS = 10


def fit(trips: DataFrame, cutoff: datetime, path: str) -> None:
    """Train on the trips picked up before ``cutoff`` and save the model.

    The trips are scanned once and aggregated into counts by location, hour, weekend flag and label. The
    regression uses those counts as sample weights, so its cost does not grow with the number of trips.
    """
    pickup_time = F.col("pickup_datetime")
    trip_counts = checkpoint(
        trips.filter(pickup_time < timestamp_ntz_literal(cutoff))
        .withColumns(
            {
                "weekend": is_weekend(pickup_time),
                "label": is_high_value(F.col("fare_usd")).cast("double"),
            }
        )
        .groupBy("pickup_location_id", "pickup_hour", "weekend", "label")
        .count()
    )
    require_examples(trip_counts)
    location_counts = trip_counts.groupBy("pickup_location_id").agg(
        sum_counts(F.col("count"), F.col("label") == 1).alias("hits"),
        F.sum("count").alias("trips"),
    )
    # Weight locations equally in the prior, so a busy airport does not bias the rates of low-volume locations.
    prior = location_counts.agg(
        (F.sum(F.col("hits") / F.col("trips")) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    smoothed_rate = (F.col("hits") + prior * _LOCATION_PRIOR_TRIPS) / (
        F.col("trips") + _LOCATION_PRIOR_TRIPS
    )
    location_rates = location_counts.select(
        "pickup_location_id", smoothed_rate.alias("location_rate")
    )

    examples = trip_counts.join(
        location_rates, "pickup_location_id", "left"
    ).withColumn("features", _build_features(prior))
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
    )
    SavedModel(estimator.fit(examples), location_rates, {"prior": prior}).save(path)


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``probability`` to trips with a pickup time. Unseen locations fall back to the prior."""
    saved_model = SavedModel.load(trips.sparkSession, path, LogisticRegressionModel)
    featurized_trips = (
        trips.join(saved_model.table, "pickup_location_id", "left")
        .withColumn("weekend", is_weekend(F.col("pickup_datetime")))
        .withColumn("features", _build_features(saved_model.settings["prior"]))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return saved_model.model.transform(featurized_trips).select(
        *trips.columns, probability.alias("probability")
    )


def _build_features(prior: float) -> Column:
    rate = F.coalesce("location_rate", F.lit(prior))
    return feature_vector(
        [
            F.log(rate / (1 - rate)),
            F.col("weekend"),
            *daily_fourier_terms(F.col("pickup_hour"), 2),
        ]
    )
