WITH routes AS (
    SELECT pickup_borough, pickup_zone, coalesce(borough, 'Unknown') AS dropoff_borough,
        coalesce(zone, 'Unknown') AS dropoff_zone, count(*) AS total_trips,
        sum(fare_usd)::DECIMAL(26, 2) AS total_revenue,
        avg(duration_minutes) FILTER (duration_minutes >= 0) AS avg_duration_minutes
    FROM enriched_trips LEFT JOIN taxi_zone_lookup ON dropoff_location_id = locationid GROUP BY ALL
)
SELECT there.*, coalesce(back.total_trips, 0) AS return_trips
FROM routes there LEFT JOIN routes back
    ON there.pickup_borough = back.dropoff_borough AND there.pickup_zone = back.dropoff_zone
    AND there.dropoff_borough = back.pickup_borough AND there.dropoff_zone = back.pickup_zone
