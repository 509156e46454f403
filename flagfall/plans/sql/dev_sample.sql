SELECT trip_id, $month AS report_month, pickup_borough, fare_usd,
    count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS sample_weight
FROM enriched_trips
WINDOW stratum AS (PARTITION BY $month, pickup_borough)
QUALIFY row_number() OVER (stratum ORDER BY trip_id) <= ceil(count(*) OVER stratum / 100)
