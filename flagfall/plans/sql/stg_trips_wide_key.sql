SELECT * EXCLUDE (wide_id) REPLACE (wide_id AS trip_id) FROM (
    SELECT $staging_columns,
        md5(array_to_string([coalesce(part, $null_text) FOR part IN [
            vendor_id::VARCHAR,
            strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'),
            strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%g'),
            pickup_location_id::VARCHAR,
            dropoff_location_id::VARCHAR
        ]], '-')) AS wide_id
    FROM trip_records
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        ORDER BY fare_amount, tip_amount
    ) = 1
)
