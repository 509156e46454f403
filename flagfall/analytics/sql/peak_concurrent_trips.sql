WITH events AS (
    SELECT pickup_borough, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS step
    FROM enriched_trips WHERE dropoff_datetime > pickup_datetime
), levels AS (
    SELECT *, (sum(step) OVER (PARTITION BY pickup_borough ORDER BY moment))::BIGINT AS under_way FROM events
)
SELECT moment::DATE AS pickup_date, pickup_borough, under_way AS peak_trips, moment AS peak_time
FROM levels WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY moment::DATE, pickup_borough ORDER BY under_way DESC, moment) = 1
