WITH totals AS (
    SELECT (SELECT count(*) FROM taxi_zone_lookup) AS zones, count(*) AS trips,
        count(DISTINCT ($month, pickup_borough)) AS months,
        count(DISTINCT (pickup_hour, day_of_week, pickup_borough, pickup_zone)) AS cells,
        sum(fare_usd)::DECIMAL(26, 2) AS revenue,
        count(*) FILTER (fare_usd > 50 AND fare_usd < 500) AS high_value,
        count(*) FILTER (fare_usd > 100) AS outliers, count(*) FILTER (fare_usd > 200) AS anomalies
    FROM enriched_trips
)
SELECT listed.* FROM totals, LATERAL (VALUES
    ('taxi_zone_lookup', 'silver', zones, NULL, NULL, NULL),
    ('snp_taxi_zones', 'snapshots', zones, NULL, NULL, NULL),
    ('stg_taxi_trips', 'silver', trips, trips, revenue, NULL),
    ('int_taxi_enriched', 'silver', trips, trips, revenue, NULL),
    ('fct_business_performance', 'gold', months, trips, revenue, NULL),
    ('fct_taxi_monthly_performance', 'gold', months, trips, revenue, anomalies),
    ('fct_demand_analysis', 'gold', cells, trips, NULL, NULL),
    ('fct_trip_analysis', 'gold', trips, trips, revenue, high_value),
    ('fct_outlier_detection', 'gold', trips, trips, revenue, outliers),
    ('fct_anomaly_detection', 'gold', trips, trips, revenue, anomalies)
) listed(table_name, layer, row_count, trip_total, revenue_total, flagged_total)
