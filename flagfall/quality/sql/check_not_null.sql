SELECT trip_id, column_name
FROM staged_trips, LATERAL (VALUES
    ('trip_id', trip_id IS NULL),
    ('fare_usd', fare_usd IS NULL),
    ('pickup_datetime', pickup_datetime IS NULL),
    ('dropoff_datetime', dropoff_datetime IS NULL),
    ('pickup_location_id', pickup_location_id IS NULL),
    ('dropoff_location_id', dropoff_location_id IS NULL)
) tested(column_name, is_missing)
WHERE is_missing
