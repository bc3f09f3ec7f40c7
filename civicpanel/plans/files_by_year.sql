-- Objects of each feed per year token of their file name.
WITH f AS (
    SELECT CASE WHEN starts_with(object_key, 'landing/city_service_requests_') THEN 'requests'
                WHEN starts_with(object_key, 'incidents/city_incidents_') THEN 'incidents' END AS feed,
           regexp_extract(object_key, '([^/]*)$', 1) AS file_name,
           size_bytes
    FROM landing_files
),
t AS (
    SELECT feed, size_bytes,
           CASE WHEN feed = 'requests' THEN split_part(file_name, '_', 4) ELSE split_part(file_name, '_', 3) END AS token
    FROM f WHERE feed IS NOT NULL
)
SELECT feed,
       CASE WHEN regexp_matches(token, '^[0-9]+$') THEN TRY_CAST(token AS INTEGER) END AS year,
       count(*) AS file_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files
FROM t
GROUP BY ALL
