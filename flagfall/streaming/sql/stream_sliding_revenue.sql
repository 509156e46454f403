SELECT (pickup_datetime::DATE - back)::TIMESTAMP AS window_start,
    (pickup_datetime::DATE - back + 7)::TIMESTAMP AS window_end,
    coalesce(borough, 'Unknown') AS pickup_borough, count(*) AS record_count,
    sum(fare_usd)::DECIMAL(26, 2) AS total_revenue, count(*) FILTER (fare_usd > 200) AS total_anomalies
FROM (SELECT *, $fare_usd AS fare_usd, unnest(range(7))::INTEGER AS back FROM trip_records)
LEFT JOIN taxi_zone_lookup ON pickup_location_id = locationid
WHERE pickup_datetime IS NOT NULL GROUP BY ALL
