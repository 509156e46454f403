SELECT file_name, count(*) FILTER (is_object) AS loaded_records, count(*) FILTER (NOT is_object) AS rejected_records,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM judged_records GROUP BY file_name
