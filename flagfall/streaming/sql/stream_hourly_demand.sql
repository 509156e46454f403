SELECT date_trunc('hour', pickup_datetime) AS hour_start, $zone_names,
    count(DISTINCT (vendor_id, pickup_datetime)) AS trip_count
FROM trip_records LEFT JOIN taxi_zone_lookup ON pickup_location_id = locationid
WHERE pickup_datetime IS NOT NULL GROUP BY ALL
