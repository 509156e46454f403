WITH split AS (
    SELECT regexp_extract(
        line_text,
        '^(\d{1,18}|"\d{1,18}")' || repeat(',("(?:[^"]|"")*"|[^",]*?)', 3) || '\r?\z',
        ['id', 'borough', 'zone', 'service_zone']
    ) AS f
    FROM zone_csv_lines
), unquoted AS (
    SELECT [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN [f.id, f.borough, f.zone, f.service_zone]] AS v
    FROM split WHERE f.id <> ''
)
SELECT v[1]::BIGINT AS locationid, v[2] AS borough, v[3] AS zone, v[4] AS service_zone FROM unquoted
