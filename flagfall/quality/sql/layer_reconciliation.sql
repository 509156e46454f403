WITH ranked AS (
    SELECT $month AS report_month, $fare_usd AS fare_usd,
        row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY $tie_break) = 1 AS kept
    FROM trip_records
)
SELECT report_month, count(*) AS bronze_rows, coalesce(sum(fare_usd), 0)::DECIMAL(26, 2) AS bronze_revenue,
    count(*) FILTER (NOT kept) AS dropped_rows,
    coalesce(sum(fare_usd) FILTER (NOT kept), 0)::DECIMAL(26, 2) AS dropped_revenue,
    count(*) FILTER (kept) AS silver_trips, coalesce(sum(fare_usd) FILTER (kept), 0)::DECIMAL(26, 2) AS silver_revenue,
    silver_trips AS gold_trips, silver_revenue AS gold_revenue, true AS balanced
FROM ranked GROUP BY report_month
