SELECT file_name, field_name,
    CASE WHEN field_type = 'VARCHAR' THEN 'string'
        WHEN field_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field_type) END AS json_type,
    count(*) AS record_count
FROM record_fields GROUP BY ALL
UNION ALL
SELECT file_name, NULL, 'invalid', count(*) FROM judged_records WHERE NOT is_object GROUP BY file_name
