-- Per feed, day and area: cleaned rows with a day.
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
)
SELECT 'requests' AS feed, event_day, area, count(*) AS row_count
FROM req WHERE event_day IS NOT NULL GROUP BY event_day, area
UNION ALL
SELECT 'incidents' AS feed, event_day, area, count(*) AS row_count
FROM inc WHERE event_day IS NOT NULL GROUP BY event_day, area
