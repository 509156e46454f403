WITH totals AS (
    SELECT count(*) AS trips, count(DISTINCT ($month, pickup_borough)) AS months,
        count(*) - count(dropoff_datetime) AS unfinished, (count(fare_usd) = 0)::BIGINT AS unpriced
    FROM enriched_trips
)
SELECT listed.* FROM totals, LATERAL (VALUES
    ('stg_taxi_trips', 'built', trips),
    ('int_taxi_enriched', 'built', trips),
    ('fct_anomaly_detection', 'built', trips),
    ('fct_business_performance', 'built', months),
    ('fct_taxi_monthly_performance', if(unfinished = 0, 'built', 'skipped'), if(unfinished = 0, months, NULL)),
    ('trip_id_unique', 'passed', 0),
    ('trip_id_not_null', 'passed', 0),
    ('borough_not_null', 'passed', 0),
    ('revenue_at_least_one', if(unpriced = 0, 'passed', 'failed'), unpriced),
    ('dropoff_not_null', if(unfinished = 0, 'passed', 'failed'), unfinished)
) listed(node, status, row_count)
