"""Queries that run the models on the input tables in a data directory.

Supervised models are trained on the trips before a cutoff, saved, and then used to score the later trips.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.functions.money import is_high_value
from flagfall.learning import anomalies, clusters, duration, fare, forecast, high_value
from flagfall.plans.inputs import staged_trips
from flagfall.plans.trips import ROUTE_COLUMNS, deduplicate_trips_up_to
from flagfall.session import materialize, create_scratch_dir
from flagfall.sources.fleets import read_trip_records

CUTOFF = datetime(2024, 1, 1)
FORECAST_START = datetime(2024, 12, 16)


def _train_test_split(
    trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def _materialize_examples(trips: DataFrame) -> DataFrame:
    """Materialize the training columns, so multiple passes during fitting do not rerun deduplication."""
    return materialize(
        trips.select(
            "pickup_datetime",
            "dropoff_datetime",
            *ROUTE_COLUMNS,
            "trip_distance",
            "fare_usd",
        )
    )


def fare_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the actual and predicted fare of each test trip, to help detect overcharges."""
    train_trips, test_trips = _train_test_split(
        staged_trips(spark, data_dir, "trip_distance"), cutoff
    )
    model_path = create_scratch_dir(spark, "model")
    fare.fit(_materialize_examples(train_trips), cutoff, model_path)
    return fare.score(fare.usable(test_trips), model_path).select(
        "trip_id", "fare_usd", "predicted_fare"
    )


def duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the duration of each test trip from its route, distance and start time."""
    train_trips, test_trips = _train_test_split(
        staged_trips(spark, data_dir, "trip_distance"), cutoff
    )
    model_path = create_scratch_dir(spark, "model")
    duration.fit(_materialize_examples(train_trips), cutoff, model_path)
    return duration.score(duration.filter_valid_trips(test_trips), model_path).select(
        "trip_id", "duration_minutes", "predicted_minutes"
    )


def high_value_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each test trip's actual high-value label and the probability predicted from pickup features."""
    train_trips, test_trips = _train_test_split(staged_trips(spark, data_dir), cutoff)
    model_path = create_scratch_dir(spark, "model")
    high_value.fit(train_trips, cutoff, model_path)
    label = is_high_value(F.col("fare_usd")).alias("is_high_value")
    return high_value.score(test_trips, model_path).select(
        "trip_id", label, "probability"
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly pickups per location for the week beginning at ``start``."""
    return forecast.forecast_week(
        deduplicate_trips_up_to(
            read_trip_records(spark, data_dir), "pickup_location_id"
        ),
        start,
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by their daily demand profile."""
    return clusters.cluster_by_demand(
        deduplicate_trips_up_to(
            read_trip_records(spark, data_dir), "pickup_location_id"
        )
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each trip from its fare, tip, distance, duration and route."""
    return anomalies.score_anomalies(
        staged_trips(spark, data_dir, "trip_distance", "payment_type")
    )
