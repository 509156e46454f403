WITH remaining AS (
    SELECT $staging_columns FROM trip_records WHERE (file_year, file_month) != (2024, 12)
    QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY $tie_break) = 1
)
SELECT b.trip_id,
    CASE WHEN a.trip_id IS NULL THEN 'removed'
        WHEN (a.dropoff_datetime, a.pickup_location_id, a.dropoff_location_id, a.fare_usd, a.tip_amount) IS DISTINCT FROM
            (b.dropoff_datetime, b.pickup_location_id, b.dropoff_location_id, b.fare_usd, b.tip_amount) THEN 'replaced'
        ELSE 'kept' END AS outcome,
    b.fare_usd AS fare_before, a.fare_usd AS fare_after, b.tip_amount AS tip_before, a.tip_amount AS tip_after
FROM staged_trips b LEFT JOIN remaining a ON a.trip_id = b.trip_id
WHERE b.trip_id IN (SELECT $trip_id FROM trip_records WHERE (file_year, file_month) = (2024, 12))
