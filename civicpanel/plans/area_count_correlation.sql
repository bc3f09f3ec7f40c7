-- Per area over panel cells: correlation and least-squares line of arrests on requests.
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
c AS (SELECT area, CAST(request_count AS DOUBLE) AS x, CAST(coalesce(incident_count, 0) AS DOUBLE) AS y FROM panel)
SELECT area, count(*) AS cells,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 AND count(*) >= 2 THEN corr(x, y) END AS corr,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept
FROM c GROUP BY area
