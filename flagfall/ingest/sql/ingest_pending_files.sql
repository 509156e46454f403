SELECT printf('%s_tripdata_%d-%02d.parquet', taxi_type, y, m) AS file_name,
    taxi_type, y::INTEGER AS file_year, m::INTEGER AS file_month,
    'https://origin.invalid/trip-data/' || file_name AS source_url,
    printf('bronze/taxi_data/year=%d/month=%02d/%s', y, m, file_name) AS dest_path
FROM unnest(['yellow', 'green', 'fhv', 'fhvhv']) types(taxi_type), range(2009, 2025) years(y), range(1, 13) months(m)
WHERE dest_path NOT IN (SELECT object_key FROM landed_files)
