-- How daily counts of complaint types and offence classes move together over all cells with requests.
WITH r AS (
    SELECT CAST(created_date AS DATE) AS d, coalesce(borough, 'Unknown') AS a,
           lower(trim(replace(coalesce(complaint_type, 'Unknown'), chr(8211), '-'))) AS t
    FROM service_requests WHERE created_date IS NOT NULL
),
i AS (
    SELECT CAST(arrest_date AS DATE) AS d,
           coalesce(CASE arrest_boro
                        WHEN 'B' THEN 'BRONX' WHEN 'K' THEN 'BROOKLYN' WHEN 'M' THEN 'MANHATTAN'
                        WHEN 'Q' THEN 'QUEENS' WHEN 'S' THEN 'STATEN ISLAND'
                        ELSE arrest_boro END, 'Unknown') AS a,
           coalesce(ofns_desc, 'Unknown') AS o
    FROM arrests
),
cells AS (SELECT DISTINCT d, a FROM r),
x AS (SELECT d, a, t, count(*) AS x FROM r GROUP BY ALL),
y AS (SELECT d, a, o, count(*) AS y FROM i SEMI JOIN cells USING (d, a) GROUP BY ALL),
xs AS (SELECT t, sum(x) AS sx, sum(x * x) AS sxx FROM x GROUP BY t),
ys AS (SELECT o, sum(y) AS sy, sum(y * y) AS syy FROM y GROUP BY o),
xy AS (SELECT t, o, sum(x * y) AS sxy FROM x JOIN y USING (d, a) GROUP BY t, o),
n AS (SELECT count(*) AS n FROM cells)
SELECT t AS complaint_type, o AS offence, CAST(sx AS BIGINT) AS request_total, CAST(sy AS BIGINT) AS incident_total,
       CASE WHEN n * sxx > sx * sx AND n * syy > sy * sy
            THEN CAST(n * coalesce(sxy, 0) - sx * sy AS DOUBLE)
                 / sqrt(CAST(n * sxx - sx * sx AS DOUBLE)) / sqrt(CAST(n * syy - sy * sy AS DOUBLE)) END AS corr
FROM xs CROSS JOIN ys CROSS JOIN n LEFT JOIN xy USING (t, o)
