SELECT *, count(*) OVER () AS table_rows FROM staged_trips ORDER BY trip_id LIMIT 10
