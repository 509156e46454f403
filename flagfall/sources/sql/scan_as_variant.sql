WITH objects AS (
    SELECT 'yellow' AS taxi_type, to_json(t) AS object, * FROM yellow_taxi_trips t
    UNION ALL BY NAME SELECT 'green' AS taxi_type, to_json(t) AS object, * FROM green_taxi_trips t
    UNION ALL BY NAME SELECT 'fhv' AS taxi_type, to_json(t) AS object, * FROM fhv_trips t
    UNION ALL BY NAME SELECT 'fhvhv' AS taxi_type, to_json(t) AS object, * FROM fhvhv_trips t
)
SELECT taxi_type, file_year, file_month,
    coalesce(array_to_string(list_sort(
        [name FOR name IN json_keys(json_merge_patch('{}', object)) IF name NOT IN ('file_year', 'file_month')]
    ), ','), '') AS field_names,
    vendorid, tpep_pickup_datetime, pulocationid, fare_amount
FROM objects
