SELECT file_year, mark AS high_water_mark, count(*) FILTER (admitted) AS admitted_rows,
    count(*) FILTER (pickup_datetime < mark) AS late_rows, count(*) FILTER (pickup_datetime = mark) AS equal_rows,
    count(*) FILTER (pickup_datetime IS NULL AND NOT admitted) AS undated_rows,
    count(DISTINCT (vendor_id, pickup_datetime)) FILTER (NOT ever_admitted) AS lost_trips
FROM (SELECT *, bool_or(admitted) OVER (PARTITION BY vendor_id, pickup_datetime) AS ever_admitted FROM marked_records)
GROUP BY file_year, mark
