SELECT dispatching_base_num, pickup_datetime,
    TRY_CAST(fare_cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(16, 2)) AS fare_usd,
    TRY_CAST(tip_cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(16, 2)) AS tip_usd,
    TRY_CAST(driver_pay_cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(16, 2)) AS driver_pay_usd,
    TRY_CAST(round(fare_cents::DECIMAL(30, 0) * 0.01) AS DECIMAL(16, 0)) AS fare_whole_usd
FROM fhvhv_trips
