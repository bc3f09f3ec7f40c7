-- Cleaned requests loaded before 2020, with June 2019 re-cleaned from every row created then.
WITH earlier AS (
    SELECT unique_key, CAST(created_date AS DATE) AS event_day, closed_date,
           coalesce(complaint_type, 'Unknown') AS complaint_type, coalesce(borough, 'Unknown') AS area
    FROM service_requests WHERE loaded_at < TIMESTAMP '2020-01-01 00:00:00'
),
fresh AS (
    SELECT unique_key, CAST(created_date AS DATE) AS event_day, closed_date,
           coalesce(complaint_type, 'Unknown') AS complaint_type, coalesce(borough, 'Unknown') AS area
    FROM service_requests
    WHERE created_date >= TIMESTAMP '2019-06-01 00:00:00' AND created_date < TIMESTAMP '2019-07-01 00:00:00'
)
SELECT * FROM earlier
WHERE event_day IS NULL OR event_day < DATE '2019-06-01' OR event_day >= DATE '2019-07-01'
UNION ALL
SELECT * FROM fresh
