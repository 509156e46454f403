"""Gold-layer marts derived from the enriched trips."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import count_flagged, revenue_per_trip, sum_money
from flagfall.functions.clock import report_month
from flagfall.functions.money import (
    ANOMALY_FARE,
    OUTLIER_FARE,
    is_above,
    is_high_value,
    net_profit,
)
from flagfall.operators.joins import BROADCAST_KEYS, semi_join


def pickup_month() -> Column:
    return report_month(F.col("pickup_datetime")).alias("report_month")


def fct_business_performance(enriched: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue, tips and revenue per trip by month and borough. Revenue excludes tips."""
    return enriched.groupBy(pickup_month(), "pickup_borough").agg(
        F.count("*").alias("total_trips"),
        sum_money(F.col("fare_usd")).alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        revenue_per_trip(F.col("fare_usd")).alias("avg_revenue_per_trip"),
    )


def fct_demand_analysis(enriched: DataFrame) -> DataFrame:
    """Count trips by hour, weekday, borough and zone. Locations with the same borough and zone are combined."""
    group_columns = ("pickup_hour", "day_of_week", "pickup_borough", "pickup_zone")
    return enriched.groupBy(*group_columns).agg(F.count("*").alias("trip_count"))


def fct_trip_analysis(enriched: DataFrame) -> DataFrame:
    """Add net profit and a high-value flag to each trip."""
    fare = F.col("fare_usd")
    return enriched.withColumns(
        {"net_profit": net_profit(fare), "is_high_value": is_high_value(fare)}
    )


def fct_outlier_detection(
    enriched: DataFrame, threshold: int = OUTLIER_FARE
) -> DataFrame:
    """Add an ``is_outlier`` flag that marks fares above ``threshold``."""
    return enriched.withColumn("is_outlier", is_above(F.col("fare_usd"), threshold))


def fct_anomaly_detection(
    enriched: DataFrame, threshold: int = ANOMALY_FARE
) -> DataFrame:
    """Add an ``is_anomaly`` flag that marks fares above ``threshold`` for investigation."""
    return enriched.withColumn("is_anomaly", is_above(F.col("fare_usd"), threshold))


def join_anomalies(enriched: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return the trips flagged in ``anomalies``, joining on ``trip_id``. Unmatched trips count as unflagged.

    Only the flagged IDs are joined, so unflagged trips are never shuffled, regardless of volume.
    """
    flagged_ids = anomalies.where("is_anomaly").select("trip_id")
    return semi_join(enriched, flagged_ids, flagged_ids.count(), BROADCAST_KEYS)


def fct_taxi_monthly_performance(
    enriched: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Aggregate trip count, revenue and anomaly count by month and borough. Only the anomalies need a join."""
    trips = enriched.select(
        pickup_month(), "pickup_borough", "fare_usd", F.lit(False).alias("is_flag")
    )
    flagged = join_anomalies(enriched, anomalies).select(
        pickup_month(), "pickup_borough", F.lit(True).alias("is_flag")
    )
    return (
        trips.unionByName(flagged, allowMissingColumns=True)
        .groupBy("report_month", "pickup_borough")
        .agg(
            F.count_if(~F.col("is_flag")).alias("total_trips"),
            sum_money(F.col("fare_usd")).alias("total_revenue"),
            count_flagged(F.col("is_flag")).alias("total_anomalies"),
        )
    )


FARE_BANDS_SCHEMA = (
    "trip_id string, fare_usd decimal(16,2), pickup_borough string, duration_minutes bigint, "
    "fare_per_minute double, fare_band string"
)


def fare_bands(trips: pd.DataFrame) -> pd.DataFrame:
    """A mart written in pandas, for `apply_pandas_model`: each trip's fare per minute and fare band."""
    fare = trips["fare_usd"].astype("string[pyarrow]").astype("float64[pyarrow]")
    minutes = trips["duration_minutes"]
    band = pd.Series("normal", index=trips.index, dtype="string[pyarrow]")
    for name, threshold in (("outlier", OUTLIER_FARE), ("anomaly", ANOMALY_FARE)):
        band = band.mask((fare > threshold).fillna(False), name)
    return trips.assign(
        fare_per_minute=fare / minutes.where((minutes > 0).fillna(False)),
        fare_band=band,
    )


def timed_trips(trips: pd.DataFrame) -> pd.DataFrame:
    """The trips that crossed at least one minute boundary."""
    return trips[(trips["duration_minutes"] > 0).fillna(False)]


def costly_trips(trips: pd.DataFrame) -> pd.DataFrame:
    """The trips that cost more than five dollars a minute."""
    return trips[(trips["fare_usd"] > trips["duration_minutes"] * 5).fillna(False)]
