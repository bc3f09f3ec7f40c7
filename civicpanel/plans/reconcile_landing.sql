-- Planned request pages against landed objects.
WITH m AS (
    SELECT year(created_date) AS y, month(created_date) AS m, count(*) AS n
    FROM service_requests WHERE created_date IS NOT NULL GROUP BY ALL
),
planned AS (
    SELECT format('landing/city_service_requests_{}_{}_p{}.csv', y, m, page) AS object_key,
           CAST(least(50000, n - 50000 * (page - 1)) AS BIGINT) AS page_rows
    FROM (SELECT *, unnest(range(1, CAST(ceil(n / 50000.0) AS BIGINT) + 1)) AS page FROM m)
),
landed AS (
    SELECT object_key, size_bytes FROM landing_files
    WHERE size_bytes > 0 AND regexp_full_match(object_key, 'landing/city_service_requests_[0-9]+_[0-9]+_p[0-9]+\.csv')
)
SELECT object_key,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN page_rows IS NULL THEN 'unplanned' ELSE 'landed' END AS status,
       page_rows, size_bytes
FROM planned FULL JOIN landed USING (object_key)
