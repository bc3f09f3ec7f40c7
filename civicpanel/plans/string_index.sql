-- Borough and weekday values numbered by falling row frequency, ties by ascending value.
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
rc AS (
    SELECT event_day, area, count(*) AS request_count FROM req
    WHERE event_day IS NOT NULL GROUP BY event_day, area
),
ic AS (
    SELECT event_day, area, count(*) AS incident_count FROM inc
    WHERE event_day IS NOT NULL GROUP BY event_day, area
),
panel AS (
    SELECT rc.event_day, rc.area, rc.request_count, ic.incident_count
    FROM rc LEFT JOIN ic ON rc.event_day = ic.event_day AND rc.area = ic.area
),
cells AS (
    SELECT event_day, area, strftime(event_day, '%a') AS day_name,
           CAST(CASE WHEN isodow(event_day) IN (6, 7) THEN 1.0 ELSE 0.0 END AS DOUBLE) AS is_weekend,
           CAST(year(event_day) AS INTEGER) AS year, CAST(month(event_day) AS INTEGER) AS month,
           request_count,
           CAST(coalesce(incident_count, 0) AS DOUBLE) AS label,
           CAST(request_count AS DOUBLE) AS weight
    FROM panel
),
f AS (
    SELECT 'area' AS column_name, area AS value, CAST(sum(request_count) AS BIGINT) AS frequency FROM cells GROUP BY area
    UNION ALL
    SELECT 'day_name' AS column_name, day_name AS value, CAST(sum(request_count) AS BIGINT) AS frequency FROM cells GROUP BY day_name
),
ranked AS (
    SELECT column_name, value, frequency,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS DOUBLE) AS index
    FROM f
)
SELECT * FROM ranked
UNION ALL
SELECT column_name, NULL AS value, CAST(0 AS BIGINT) AS frequency, CAST(count(*) AS DOUBLE) AS index
FROM ranked GROUP BY column_name
