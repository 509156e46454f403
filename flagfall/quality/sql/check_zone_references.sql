SELECT taxi_type, side, location_id, count(*) AS row_count,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT taxi_type, pickup_datetime, 'pickup' AS side, pulocationid AS location_id FROM fleet_rows
    UNION ALL SELECT taxi_type, pickup_datetime, 'dropoff', dolocationid FROM fleet_rows
)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
GROUP BY ALL
