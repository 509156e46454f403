SELECT *, coalesce(fare_usd > 200, false) AS is_anomaly FROM enriched_trips
