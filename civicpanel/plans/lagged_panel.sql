-- The daily panel with arrests in the same area on the previous day and over the previous 7 days.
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
hist AS (
    SELECT p.event_day, p.area,
           CAST(coalesce(sum(ic.incident_count) FILTER (WHERE ic.event_day = p.event_day - 1), 0) AS BIGINT) AS incidents_prev_day,
           CAST(coalesce(sum(ic.incident_count), 0) AS BIGINT) AS incidents_prev_week
    FROM panel p
    LEFT JOIN ic ON ic.area = p.area AND ic.event_day >= p.event_day - 7 AND ic.event_day <= p.event_day - 1
    GROUP BY p.event_day, p.area
)
SELECT p.event_day, p.area, p.request_count, p.incident_count,
       strftime(p.event_day, '%a') AS day_name,
       CAST(CASE WHEN isodow(p.event_day) IN (6, 7) THEN 1.0 ELSE 0.0 END AS DOUBLE) AS is_weekend,
       h.incidents_prev_day, h.incidents_prev_week
FROM panel p JOIN hist h ON p.event_day = h.event_day AND p.area = h.area
