WITH zones AS (
    SELECT $month AS report_month, pickup_borough, pickup_zone, count(*) AS trips, sum(fare_usd) AS fares
    FROM enriched_trips WHERE pickup_datetime IS NOT NULL AND fare_usd > 50 AND fare_usd < 500 GROUP BY ALL
)
SELECT report_month,
    row_number() OVER (PARTITION BY report_month ORDER BY fares DESC, pickup_borough, pickup_zone)::INTEGER AS zone_rank,
    pickup_borough, pickup_zone, trips AS high_value_trips, fares::DOUBLE * 0.85 AS net_profit,
    fares::DOUBLE / (sum(fares) OVER (PARTITION BY report_month))::DOUBLE AS profit_share
FROM zones QUALIFY zone_rank <= 5
