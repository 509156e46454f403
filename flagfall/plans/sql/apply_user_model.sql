SELECT trip_id, fare_usd, pickup_borough, duration_minutes,
    CASE WHEN duration_minutes > 0 THEN fare_usd::DOUBLE / duration_minutes END AS fare_per_minute,
    CASE WHEN fare_usd > 200 THEN 'anomaly' WHEN fare_usd > 100 THEN 'outlier' ELSE 'normal' END AS fare_band
FROM enriched_trips
