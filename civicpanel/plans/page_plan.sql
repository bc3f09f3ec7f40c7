-- Pages of 50,000 rows per month of the request dataset.
WITH m AS (
    SELECT CAST(year(created_date) AS INTEGER) AS year, CAST(month(created_date) AS INTEGER) AS month,
           count(*) AS n
    FROM service_requests WHERE created_date IS NOT NULL
    GROUP BY year(created_date), month(created_date)
),
p AS (
    SELECT year, month, n, CAST(unnest(range(1, CAST(ceil(n / 50000.0) AS BIGINT) + 1)) AS INTEGER) AS page
    FROM m
)
SELECT year, month, page,
       CAST(50000 * (page - 1) AS BIGINT) AS page_offset,
       CAST(least(50000, n - 50000 * (page - 1)) AS BIGINT) AS page_rows,
       format('city_service_requests_{}_{}_p{}.csv', year, month, page) AS file_name
FROM p
