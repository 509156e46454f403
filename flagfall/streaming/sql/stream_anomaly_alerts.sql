SELECT DISTINCT $trip_id AS trip_id, pickup_location_id, $fare_usd AS fare_usd,
    if(fare_usd > 200, 'anomaly', 'outlier') AS severity, pickup_datetime, $zone_names
FROM trip_records LEFT JOIN taxi_zone_lookup ON pickup_location_id = locationid
WHERE fare_usd > 100
