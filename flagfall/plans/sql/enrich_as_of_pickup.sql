SELECT trip_id, pickup_datetime, pickup_location_id, $zone_names, locationid IS NOT NULL AS matched
FROM staged_trips LEFT JOIN zone_releases ON pickup_location_id = locationid AND released_at <= pickup_datetime
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY released_at DESC) = 1
