SELECT fare_amount, $fare_usd AS fare_usd,
    coalesce(TRY_CAST(fare_amount::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, fare_amount, 0) AS clean_fare,
    count(*) AS row_count
FROM yellow_taxi_trips GROUP BY fare_amount
