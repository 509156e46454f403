WITH counts AS (
    SELECT $month AS report_month, coalesce(borough, 'Unknown') AS pickup_borough, taxi_type,
        count(DISTINCT (pickup_datetime, dropoff_datetime, pulocationid, dolocationid)) AS trip_count
    FROM fleet_rows LEFT JOIN taxi_zone_lookup ON pulocationid = locationid
    WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY report_month, pickup_borough) AS market_share FROM counts
