SELECT taxi_type, file_year, file_month, count(*) AS row_count, count(*) - count(DISTINCT r) AS repeated_rows,
    count(*) FILTER ($month < make_date(file_year, file_month, 1)) AS late_rows,
    count(*) FILTER ($month > make_date(file_year, file_month, 1)) AS future_rows,
    count(*) FILTER (pickup_datetime IS NULL) AS undated_rows,
    count(DISTINCT pickup_datetime::DATE) FILTER ($month = make_date(file_year, file_month, 1)) AS active_days
FROM fleet_rows r GROUP BY taxi_type, file_year, file_month
