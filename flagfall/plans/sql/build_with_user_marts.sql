WITH earlier_trips AS (
    SELECT * FROM trip_records WHERE file_year < (SELECT max(file_year) FROM trip_records)
    QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime ORDER BY $tie_break) = 1
), loads AS (
    SELECT true AS is_earlier, $fare_usd AS fare_usd, $duration FROM earlier_trips
    UNION ALL SELECT false, $fare_usd, $duration FROM distinct_trips
), kept AS (
    SELECT 'user_timed_trips' AS table_name, * FROM loads WHERE duration_minutes > 0
    UNION ALL SELECT 'user_costly_trips', * FROM loads WHERE duration_minutes > 0 AND fare_usd > 5 * duration_minutes
), runs AS (
    SELECT run, run = 2 AND (SELECT count(*) > count(dropoff_datetime) FROM distinct_trips) AS is_skipped,
        unnest(['user_timed_trips', 'user_costly_trips']) AS table_name
    FROM (VALUES (1), (2), (3)) numbers(run)
)
SELECT run, runs.table_name, if(is_skipped, 'skipped', 'built') AS status,
    count(duration_minutes) AS row_count, sum(fare_usd)::DECIMAL(26, 2) AS revenue_total
FROM runs LEFT JOIN kept ON runs.table_name = kept.table_name AND is_earlier = (run = 1 OR is_skipped)
GROUP BY ALL
