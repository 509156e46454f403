SELECT *, count(*) AS rows_cnt FROM yellow_taxi_trips GROUP BY ALL
