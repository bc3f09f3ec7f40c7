-- One row per (raw request, failed rule) with the offending value.
SELECT unique_key, loaded_at, 'missing_day' AS rule, strftime(created_date, '%Y-%m-%d %H:%M:%S') AS value
FROM service_requests
WHERE created_date IS NULL OR created_date < TIMESTAMP '2010-01-01 00:00:00'
   OR created_date > TIMESTAMP '2022-12-31 23:59:59'
UNION ALL
SELECT unique_key, loaded_at, 'unknown_area' AS rule, borough AS value
FROM service_requests
WHERE borough IS NULL OR borough NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
