-- Per borough, status and month: requests that had this status at the month's end, by the versions seen until then.
WITH p AS (
    SELECT fetched_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM api_records
),
v AS (
    SELECT unique_key, borough, status, loaded_at AS seen, 0 AS api FROM service_requests
    UNION ALL
    SELECT TRY_CAST(b->>'unique_key' AS BIGINT), b->>'borough', b->>'status', fetched_at, 1 FROM p WHERE b IS NOT NULL
),
u AS (
    SELECT unique_key, coalesce(borough, 'Unknown') AS area, coalesce(status, 'Unknown') AS status, CAST(date_trunc('month', seen) AS DATE) AS month
    FROM v WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, date_trunc('month', seen) ORDER BY seen DESC, api DESC) = 1
),
m AS (
    SELECT CAST(unnest(generate_series((SELECT min(month) FROM u), (SELECT max(month) FROM u), INTERVAL 1 MONTH)) AS DATE) AS month
),
k AS (SELECT DISTINCT unique_key FROM u)
SELECT u.area, u.status, m.month, count(*) AS requests
FROM (SELECT k.unique_key, m.month FROM k CROSS JOIN m) AS m
ASOF JOIN u ON m.unique_key = u.unique_key AND m.month >= u.month
GROUP BY ALL
