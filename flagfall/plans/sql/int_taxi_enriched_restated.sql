SELECT t.*, $zone_names, $duration
FROM staged_trips t LEFT JOIN latest_zones ON pickup_location_id = locationid
