WITH versions AS (
    SELECT vendor_id, pickup_datetime, revised_at, $fare_usd AS fare_usd,
        (dropoff_datetime, pickup_location_id, dropoff_location_id, fare_usd, tip_amount) AS content
    FROM (FROM trip_records UNION ALL BY NAME FROM revision_records)
    QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime, revised_at ORDER BY $tie_break) = 1
), compared AS (
    SELECT *, row_number() OVER trip = 1 AS is_new, lag(content) OVER trip AS content_before,
        lag(fare_usd) OVER trip AS fare_before
    FROM versions WINDOW trip AS (PARTITION BY vendor_id, pickup_datetime ORDER BY revised_at NULLS FIRST)
)
SELECT revised_at, $month AS report_month,
    count(*) FILTER (is_new) AS added_trips,
    count(*) FILTER (NOT is_new AND content IS DISTINCT FROM content_before) AS changed_trips,
    count(*) FILTER (NOT is_new AND content IS NOT DISTINCT FROM content_before) AS unchanged_trips,
    sum(coalesce(fare_usd, 0) - coalesce(fare_before, 0))::DECIMAL(26, 2) AS revenue_change
FROM compared WHERE revised_at IS NOT NULL GROUP BY ALL
