WITH variants AS (
    SELECT $trip_id AS trip_id, $fare_usd AS fare_usd, count(*) AS copies,
        row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY $tie_break) AS place
    FROM trip_records GROUP BY vendor_id, pickup_datetime, $tie_break
)
SELECT trip_id, sum(copies)::BIGINT AS record_count, count(*) AS variant_count,
    max(fare_usd) FILTER (place = 1) AS kept_fare, (sum(fare_usd) FILTER (place > 1))::DECIMAL(26, 2) AS dropped_fare
FROM variants GROUP BY trip_id HAVING count(*) > 1
