SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, count(*) AS approx_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM fleet_rows WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2 QUALIFY approx_rows * 500 >= total_rows
