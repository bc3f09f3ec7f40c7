-- Per day, area and folded complaint type (en dash as '-', trimmed, lower case): request rows.
SELECT CAST(created_date AS DATE) AS event_day,
       coalesce(borough, 'Unknown') AS area,
       lower(trim(replace(coalesce(complaint_type, 'Unknown'), '–', '-'))) AS complaint_type,
       count(*) AS row_count
FROM service_requests
WHERE created_date IS NOT NULL
GROUP BY ALL
