WITH pickups AS (
    SELECT *, rank() OVER (ORDER BY pickup_datetime) - 1 AS earlier, count(*) OVER (ORDER BY pickup_datetime) AS so_far
    FROM (SELECT DISTINCT vendor_id, pickup_datetime FROM trip_records) WHERE COLUMNS(*) IS NOT NULL
), gaps AS (
    SELECT vendor_id, lag(pickup_datetime) OVER vendor AS gap_start, pickup_datetime AS gap_end,
        earlier - lag(so_far) OVER vendor AS other_trips
    FROM pickups WINDOW vendor AS (PARTITION BY vendor_id ORDER BY pickup_datetime)
)
SELECT vendor_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds, other_trips
FROM gaps WHERE gap_end > gap_start + INTERVAL 6 HOUR
