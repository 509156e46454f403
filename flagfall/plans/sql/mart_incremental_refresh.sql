WITH revised AS (
    SELECT $staging_columns, revised_at FROM (FROM trip_records UNION ALL BY NAME FROM revision_records)
    QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY revised_at DESC, $tie_break) = 1
)
SELECT $month AS report_month, coalesce(borough, 'Unknown') AS pickup_borough, $business_figures,
    sum(count(revised_at)) OVER (PARTITION BY report_month) > 0 AS refreshed
FROM revised LEFT JOIN taxi_zone_lookup ON pickup_location_id = locationid
GROUP BY 1, 2
