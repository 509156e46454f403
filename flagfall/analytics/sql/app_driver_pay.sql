WITH rides AS (
    SELECT DISTINCT
        nullif(translate(trim(dispatching_base_num, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
            AS provider,
        pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
        TRY_CAST(fare_cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(16, 2)) AS fare,
        TRY_CAST(driver_pay_cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(16, 2)) AS pay
    FROM fhvhv_trips
)
SELECT $month AS report_month, provider, coalesce(borough, 'Unknown') AS pickup_borough, count(*) AS ride_count,
    sum(fare)::DECIMAL(26, 2) AS total_fare, sum(pay)::DECIMAL(26, 2) AS total_pay,
    sum(pay)::DOUBLE / sum(fare)::DOUBLE AS driver_share,
    sum(pay)::DOUBLE / (sum(date_diff('microsecond', pickup_datetime, dropoff_datetime)) / 3.6e9) AS pay_per_hour
FROM rides LEFT JOIN taxi_zone_lookup ON pulocationid = locationid
WHERE fare > 0 AND pay IS NOT NULL AND dropoff_datetime > pickup_datetime
GROUP BY ALL
