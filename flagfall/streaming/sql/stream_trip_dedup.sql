SELECT DISTINCT $trip_id AS trip_id, pickup_datetime, $tie_break FROM trip_records
