SELECT $staging_columns FROM (FROM trip_records UNION ALL BY NAME FROM revision_records)
QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY revised_at DESC, $tie_break) = 1
