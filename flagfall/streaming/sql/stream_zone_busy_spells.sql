WITH instants AS (
    SELECT pickup_location_id, pickup_datetime, count(*) AS records,
        pickup_datetime > lag(pickup_datetime) OVER (
            PARTITION BY pickup_location_id ORDER BY pickup_datetime
        ) + INTERVAL 15 MINUTE AS breaks
    FROM trip_records WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2
), numbered AS (
    SELECT *, sum(if(breaks, 1, 0)) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM instants
)
SELECT pickup_location_id, min(pickup_datetime) AS spell_start, max(pickup_datetime) AS spell_end,
    sum(records)::BIGINT AS record_count
FROM numbered GROUP BY pickup_location_id, spell
