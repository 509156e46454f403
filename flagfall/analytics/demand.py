"""Trip demand reports by pickup time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import WEEKDAYS
from flagfall.plans.trips import filter_dated_trips
from flagfall.session import checkpoint


def build_weekly_demand_grid(enriched: DataFrame) -> DataFrame:
    """Pivot trip counts by weekday for all 24 hours of each zone with trips, flagging its earliest peak hour."""
    zone_columns = ("pickup_borough", "pickup_zone")
    hour = F.col("pickup_hour")
    hourly_counts = (
        filter_dated_trips(enriched)
        .groupBy(
            *zone_columns, (F.weekday("pickup_datetime") * 24 + hour).alias("week_hour")
        )
        .count()
    )
    # Each zone's map has at most 168 entries, one per hour of the week.
    counts_by_zone = hourly_counts.groupBy(*zone_columns).agg(
        F.map_from_entries(F.collect_list(F.struct("week_hour", "count"))).alias("week")
    )
    weekday_columns = {
        f"{day.lower()}_trips": F.zeroifnull(
            F.try_element_at("week", hour + 24 * index)
        )
        for index, day in enumerate(WEEKDAYS)
    }
    peak_hour_window = Window.partitionBy(*zone_columns).orderBy(
        F.desc(sum(map(F.col, weekday_columns))), hour
    )
    return (
        counts_by_zone.withColumn(
            "pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
        )
        .withColumns(weekday_columns)
        .select(
            *zone_columns,
            hour,
            *weekday_columns,
            (F.row_number().over(peak_hour_window) == 1).alias("is_peak_hour"),
        )
    )


def detect_daily_anomalies(
    enriched: DataFrame, baseline_weeks: int = 8, z_threshold: int = 3
) -> DataFrame:
    """Compare daily trip counts per borough with the same weekday over the previous ``baseline_weeks`` weeks.

    The output covers every date with trips in any borough. Days without trips count as zero. A day is an anomaly if it is
    more than ``z_threshold`` standard deviations from the baseline. The check uses integer arithmetic to avoid rounding errors.
    """
    date = F.col("pickup_date")
    pickups = filter_dated_trips(enriched).withColumn(
        "pickup_date", F.to_date("pickup_datetime")
    )
    counts = checkpoint(pickups.groupBy(date, "pickup_borough").count())
    # Both collections are bounded by the number of boroughs in the zone lookup table.
    boroughs = counts.agg(F.collect_set("pickup_borough")).scalar()
    daily_counts = (
        counts.groupBy(date)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("pickup_borough", "count"))
            ).alias("counts")
        )
        .withColumn("boroughs", boroughs)
        .select(date, "counts", F.explode("boroughs").alias("pickup_borough"))
        .select(
            date,
            "pickup_borough",
            F.zeroifnull(F.try_element_at("counts", "pickup_borough")).alias(
                "trip_count"
            ),
        )
    )

    weekday_window = Window.partitionBy("pickup_borough", F.weekday(date)).orderBy(
        F.unix_date(date)
    )
    baseline_window = weekday_window.rangeBetween(-7 * baseline_weeks, -7)
    trip_count = F.col("trip_count").cast("decimal(14,0)")
    total = F.col("total")
    baseline_sums = {
        "total": F.zeroifnull(F.sum(trip_count).over(baseline_window)).cast(
            "decimal(17,0)"
        ),
        "squares": F.zeroifnull(F.sum(trip_count * trip_count).over(baseline_window)),
    }
    scaled_variance = F.col("squares") * baseline_weeks - total * total
    scaled_deviation = trip_count * baseline_weeks - total
    exceeds_threshold = (
        scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
    )
    return daily_counts.withColumns(baseline_sums).select(
        *daily_counts.columns,
        (total.cast("double") / baseline_weeks).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_weeks).alias("baseline_stddev"),
        ((scaled_variance > 0) & exceeds_threshold).alias("is_anomaly"),
    )
