SELECT $staging_columns FROM typed_records
WHERE is_object AND starts_with(file_name, 'yellow_')
QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY $tie_break) = 1
