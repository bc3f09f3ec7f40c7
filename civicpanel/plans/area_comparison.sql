-- Distinct keys per area in both cleaned feeds, areas present in both.
WITH req AS (
    SELECT unique_key, CAST(created_date AS DATE) AS event_day, closed_date,
           coalesce(complaint_type, 'Unknown') AS complaint_type,
           coalesce(borough, 'Unknown') AS area
    FROM service_requests
),
inc AS (
    SELECT arrest_key, CAST(arrest_date AS DATE) AS event_day,
           coalesce(CASE arrest_boro
                        WHEN 'B' THEN 'BRONX' WHEN 'K' THEN 'BROOKLYN' WHEN 'M' THEN 'MANHATTAN'
                        WHEN 'Q' THEN 'QUEENS' WHEN 'S' THEN 'STATEN ISLAND'
                        ELSE arrest_boro END, 'Unknown') AS area,
           coalesce(pd_desc, 'Unknown') AS pd_desc
    FROM arrests
),
i AS (SELECT area, count(DISTINCT arrest_key) AS incident_keys FROM inc GROUP BY area),
r AS (SELECT area, count(DISTINCT unique_key) AS request_keys FROM req GROUP BY area)
SELECT i.area, i.incident_keys, r.request_keys
FROM i JOIN r ON i.area = r.area
