WITH labelled AS (
    SELECT $month AS report_month, coalesce(old.borough, 'Unknown') AS borough_then,
        coalesce(latest.borough, 'Unknown') AS borough_now, fare_usd
    FROM staged_trips
    LEFT JOIN zone_releases old ON pickup_location_id = old.locationid AND old.released_at <= pickup_datetime
    LEFT JOIN latest_zones latest ON pickup_location_id = latest.locationid
    WHERE pickup_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY old.released_at DESC) = 1
)
SELECT report_month, borough_then, borough_now, count(*) AS moved_trips, sum(fare_usd)::DECIMAL(26, 2) AS moved_revenue
FROM labelled WHERE borough_then <> borough_now GROUP BY ALL
