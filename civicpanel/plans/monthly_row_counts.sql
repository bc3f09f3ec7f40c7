-- Raw rows per month of each feed; rows without a date are left out.
SELECT 'requests' AS feed, CAST(year(created_date) AS INTEGER) AS year,
       CAST(month(created_date) AS INTEGER) AS month, count(*) AS row_count
FROM service_requests WHERE created_date IS NOT NULL
GROUP BY year(created_date), month(created_date)
UNION ALL
SELECT 'incidents' AS feed, CAST(year(arrest_date) AS INTEGER) AS year,
       CAST(month(arrest_date) AS INTEGER) AS month, count(*) AS row_count
FROM arrests WHERE arrest_date IS NOT NULL
GROUP BY year(arrest_date), month(arrest_date)
