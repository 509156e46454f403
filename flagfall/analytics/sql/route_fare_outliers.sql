WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS n, list(fare_usd ORDER BY fare_usd) AS fares
    FROM staged_trips WHERE fare_usd IS NOT NULL GROUP BY ALL
), quartiles AS (
    SELECT pickup_location_id, dropoff_location_id, fares[(n + 3) // 4] AS q1_fare, fares[(3 * n + 3) // 4] AS q3_fare
    FROM routes WHERE n >= 8
)
SELECT trip_id, pickup_location_id, dropoff_location_id, fare_usd, q1_fare, q3_fare,
    if(fare_usd > q3_fare, 'high', 'low') AS direction
FROM staged_trips JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE fare_usd NOT BETWEEN q1_fare - 3 * (q3_fare - q1_fare) AND q3_fare + 3 * (q3_fare - q1_fare)
