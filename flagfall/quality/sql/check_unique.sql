SELECT $trip_id AS trip_id, count(*) AS n_records FROM trip_records GROUP BY 1 HAVING count(*) > 1
