WITH counts AS (
    SELECT file_year, file_month, count(*) AS row_count, count(COLUMNS(* EXCLUDE (file_year, file_month)))
    FROM yellow_taxi_trips GROUP BY GROUPING SETS ((file_year, file_month), ())
)
SELECT file_year, file_month, column_name, row_count, filled_count, filled_count > 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (file_year, file_month, row_count)) INTO NAME column_name VALUE filled_count)
