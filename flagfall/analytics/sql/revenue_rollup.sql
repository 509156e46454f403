SELECT CASE grouping(pickup_year, pickup_borough, pickup_zone)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    pickup_year, pickup_borough, pickup_zone, count(*) AS total_trips,
    sum(fare_usd)::DECIMAL(26, 2) AS total_revenue, count(*) FILTER (fare_usd > 200) AS total_anomalies
FROM (SELECT *, year(pickup_datetime)::INTEGER AS pickup_year FROM enriched_trips)
GROUP BY ROLLUP (pickup_year, pickup_borough, pickup_zone) HAVING count(*) > 0
