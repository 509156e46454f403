SELECT printf('year=%d/month=%02d', file_year, file_month) AS folder, 'yellow' AS taxi_type, count(*) AS row_count,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM trip_records GROUP BY ALL
