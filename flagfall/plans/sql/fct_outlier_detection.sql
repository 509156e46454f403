SELECT *, coalesce(fare_usd > 100, false) AS is_outlier FROM enriched_trips
