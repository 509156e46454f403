SELECT *, fare_usd::DOUBLE * 0.85 AS net_profit, coalesce(fare_usd > 50 AND fare_usd < 500, false) AS is_high_value
FROM enriched_trips
