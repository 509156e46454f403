SELECT $staging_columns FROM trip_records
QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY file_year = 2023 DESC, $tie_break) = 1
