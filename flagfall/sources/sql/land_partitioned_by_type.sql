SELECT printf('type=%s/year=%d/month=%02d', taxi_type, file_year, file_month) AS folder, taxi_type,
    count(*) AS row_count, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM fleet_rows GROUP BY ALL
