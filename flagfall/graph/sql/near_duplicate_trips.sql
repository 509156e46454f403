WITH RECURSIVE keyed AS (SELECT *, $trip_id AS trip_id FROM distinct_trips),
links AS (
    SELECT a.trip_id, b.trip_id AS other_id, b.pickup_datetime AS other_pickup
    FROM keyed a JOIN keyed b USING (vendor_id, pickup_location_id, dropoff_location_id)
    WHERE a.trip_id <> b.trip_id
        AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 10000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 30000000
), reachable AS (
    SELECT * FROM links
    UNION SELECT r.trip_id, l.other_id, l.other_pickup FROM reachable r JOIN links l ON l.trip_id = r.other_id
)
SELECT trip_id, arg_min(other_id, other_pickup) AS original_trip_id, count(*) AS group_size,
    trip_id = original_trip_id AS is_original
FROM reachable GROUP BY trip_id
