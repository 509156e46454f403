WITH faults AS (
    SELECT *, $fare_usd AS fare_usd,
        CASE WHEN pickup_datetime IS NULL THEN 'no_pickup'
            WHEN $month > make_date(file_year, file_month, 1) THEN 'future_pickup'
            WHEN dropoff_datetime IS NULL OR dropoff_datetime < pickup_datetime THEN 'bad_duration'
            WHEN fare_usd IS NULL OR fare_usd < 0 THEN 'bad_fare' END AS fault
    FROM trip_records
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, fault ORDER BY $tie_break, file_year, file_month
    ) AS place
    FROM faults
)
SELECT file_year, file_month, coalesce(fault, if(place = 1, 'accepted', 'duplicate')) AS outcome,
    count(*) AS row_count, sum(fare_usd)::DECIMAL(26, 2) AS total_fare
FROM ranked GROUP BY ALL
