SELECT taxi_type, count(file_year) AS row_count,
    count(*) FILTER (pickup_datetime > TIMESTAMP '2025-01-02') AS future_rows,
    max(pickup_datetime) FILTER (pickup_datetime <= TIMESTAMP '2025-01-02') AS newest_pickup,
    (epoch_us(TIMESTAMP '2025-01-02') - epoch_us(newest_pickup)) // 1000000 AS age_seconds,
    coalesce(age_seconds > 604800, true) AS is_stale
FROM unnest(['yellow', 'green', 'fhv', 'fhvhv']) types(taxi_type) LEFT JOIN fleet_rows USING (taxi_type)
GROUP BY taxi_type
