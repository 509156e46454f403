SELECT taxi_type,
    nullif(translate(
        trim(coalesce(vendorid::VARCHAR, dispatching_base_num), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS provider,
    pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    coalesce($fare_usd, TRY_CAST(fare_cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(16, 2))) AS fare_usd,
    coalesce(borough, 'Unknown') AS pickup_borough, count(*) AS source_rows
FROM fleet_rows LEFT JOIN taxi_zone_lookup ON pulocationid = locationid
GROUP BY ALL
