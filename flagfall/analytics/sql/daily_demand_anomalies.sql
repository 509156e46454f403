WITH counts AS (
    SELECT pickup_datetime::DATE AS pickup_date, pickup_borough, count(*) AS trips
    FROM enriched_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT *, unnest(range(9))::INTEGER AS back
    FROM (SELECT DISTINCT pickup_date FROM counts), (SELECT DISTINCT pickup_borough FROM counts)
), sums AS (
    SELECT w.pickup_date, w.pickup_borough, coalesce(max(trips) FILTER (back = 0), 0) AS trip_count,
        coalesce(sum(trips) FILTER (back > 0), 0) AS total, coalesce(sum(trips * trips) FILTER (back > 0), 0) AS squares
    FROM weeks w LEFT JOIN counts c ON c.pickup_borough = w.pickup_borough AND c.pickup_date = w.pickup_date - 7 * back
    GROUP BY ALL
)
SELECT pickup_date, pickup_borough, trip_count, total / 8 AS baseline_mean,
    sqrt(8 * squares - total * total) / 8 AS baseline_stddev,
    8 * squares > total * total
        AND (8 * trip_count - total) * (8 * trip_count - total) > 9 * (8 * squares - total * total) AS is_anomaly
FROM sums
