SELECT coalesce(borough, 'Unknown') AS pickup_borough, day_of_week, pickup_hour, count(*) AS card_trips,
    count(*) FILTER (tip_amount > 0) AS tipped_trips, sum(tip_amount) / sum(fare_usd)::DOUBLE AS tip_rate
FROM (SELECT $staging_columns FROM distinct_trips WHERE payment_type = 1)
LEFT JOIN taxi_zone_lookup ON pickup_location_id = locationid
WHERE pickup_datetime IS NOT NULL AND fare_usd > 0 AND isfinite(tip_amount) AND tip_amount >= 0
GROUP BY ALL
