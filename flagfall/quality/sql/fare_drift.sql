WITH fares AS (
    SELECT file_year, file_month, $fare_usd AS fare FROM trip_records WHERE fare IS NOT NULL
), bands AS (
    SELECT edge AS low, lead(edge) OVER (ORDER BY edge NULLS FIRST) AS high
    FROM unnest([NULL, 0, 5, 10, 15, 20, 30, 50, 100, 200]) edges(edge)
), shares AS (
    SELECT file_year, file_month, low, count(*) AS fare_count,
        (count(*) FILTER (coalesce(fare >= low, true) AND coalesce(fare < high, true)) + 0.5) / (count(*) + 5) AS share
    FROM fares, bands GROUP BY ALL
)
SELECT now.file_year, now.file_month, now.fare_count,
    sum((now.share - earlier.share) * ln(now.share / earlier.share)) AS drift,
    coalesce(drift > 0.25, false) AS has_shifted
FROM shares now LEFT JOIN shares earlier
    ON now.file_year * 12 + now.file_month - 1 = earlier.file_year * 12 + earlier.file_month
    AND now.low IS NOT DISTINCT FROM earlier.low
GROUP BY 1, 2, 3
