WITH entries AS (
    SELECT * FROM (
        SELECT DISTINCT vendor_id, pickup_datetime, pickup_location_id, dropoff_location_id, $fare_usd AS fare_usd
        FROM trip_records
    ) WHERE COLUMNS(*) IS NOT NULL
)
SELECT r.vendor_id, r.pickup_datetime AS refund_time, r.pickup_location_id, r.dropoff_location_id,
    r.fare_usd AS refund_usd, count(c.fare_usd) AS candidate_count, max(c.pickup_datetime) AS charge_time
FROM entries r LEFT JOIN entries c
    ON c.vendor_id = r.vendor_id AND c.pickup_location_id = r.pickup_location_id
    AND c.dropoff_location_id = r.dropoff_location_id AND c.fare_usd = -r.fare_usd
    AND c.pickup_datetime BETWEEN r.pickup_datetime - INTERVAL 30 MINUTE AND r.pickup_datetime
WHERE r.fare_usd < 0 GROUP BY ALL
