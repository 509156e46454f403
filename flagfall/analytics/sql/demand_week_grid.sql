WITH dated AS (SELECT * FROM enriched_trips WHERE pickup_datetime IS NOT NULL),
grid AS (
    SELECT *, unnest(range(24))::INTEGER AS pickup_hour FROM (SELECT DISTINCT pickup_borough, pickup_zone FROM dated)
)
SELECT pickup_borough, pickup_zone, pickup_hour,
    count(*) FILTER (day_of_week = 'Mon') AS mon_trips, count(*) FILTER (day_of_week = 'Tue') AS tue_trips,
    count(*) FILTER (day_of_week = 'Wed') AS wed_trips, count(*) FILTER (day_of_week = 'Thu') AS thu_trips,
    count(*) FILTER (day_of_week = 'Fri') AS fri_trips, count(*) FILTER (day_of_week = 'Sat') AS sat_trips,
    count(*) FILTER (day_of_week = 'Sun') AS sun_trips,
    row_number() OVER (
        PARTITION BY pickup_borough, pickup_zone ORDER BY count(trip_id) DESC, pickup_hour
    ) = 1 AS is_peak_hour
FROM grid LEFT JOIN dated USING (pickup_borough, pickup_zone, pickup_hour)
GROUP BY pickup_borough, pickup_zone, pickup_hour
