WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM zone_releases)
    WINDOW editions AS (PARTITION BY locationid ORDER BY released_at)
    QUALIFY row_number() OVER editions = 1
        OR borough IS DISTINCT FROM lag(borough) OVER editions
        OR zone IS DISTINCT FROM lag(zone) OVER editions
)
SELECT locationid, borough, zone, service_zone, md5(locationid || '-' || released_at) AS version_id,
    released_at AS updated_at, released_at AS valid_from,
    lead(released_at) OVER (PARTITION BY locationid ORDER BY released_at) AS valid_to
FROM changes
