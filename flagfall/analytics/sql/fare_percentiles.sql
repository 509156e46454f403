SELECT pickup_location_id, n AS fare_count, fares[(n * 50 + 99) // 100] AS p50_fare,
    fares[(n * 90 + 99) // 100] AS p90_fare, fares[(n * 99 + 99) // 100] AS p99_fare, outlier_share, anomaly_share
FROM (
    SELECT pickup_location_id, count(*) AS n, list(fare_usd ORDER BY fare_usd) AS fares,
        avg((fare_usd > 100)::INTEGER) AS outlier_share, avg((fare_usd > 200)::INTEGER) AS anomaly_share
    FROM staged_trips WHERE fare_usd IS NOT NULL GROUP BY pickup_location_id
)
