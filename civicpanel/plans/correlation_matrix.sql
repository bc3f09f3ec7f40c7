-- Pearson correlations among weekend flag, year, month and both counts over feature rows.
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
v AS (
    SELECT CAST(CASE WHEN isodow(req.event_day) IN (6, 7) THEN 1.0 ELSE 0.0 END AS DOUBLE) AS is_weekend,
           CAST(year(req.event_day) AS DOUBLE) AS year, CAST(month(req.event_day) AS DOUBLE) AS month,
           CAST(p.request_count AS DOUBLE) AS request_count,
           CAST(coalesce(p.incident_count, 0) AS DOUBLE) AS incident_count
    FROM req JOIN panel p ON req.event_day = p.event_day AND req.area = p.area
)
    SELECT 'is_weekend' AS col_x, 'is_weekend' AS col_y,
           CASE WHEN var_pop(is_weekend) = 0 OR var_pop(is_weekend) = 0 OR var_pop(is_weekend) IS NULL OR var_pop(is_weekend) IS NULL THEN NULL
                WHEN true THEN 1.0 ELSE corr(is_weekend, is_weekend) END AS corr
    FROM v
    UNION ALL
    SELECT 'is_weekend' AS col_x, 'year' AS col_y,
           CASE WHEN var_pop(is_weekend) = 0 OR var_pop(year) = 0 OR var_pop(is_weekend) IS NULL OR var_pop(year) IS NULL THEN NULL
                 ELSE corr(is_weekend, year) END AS corr
    FROM v
    UNION ALL
    SELECT 'is_weekend' AS col_x, 'month' AS col_y,
           CASE WHEN var_pop(is_weekend) = 0 OR var_pop(month) = 0 OR var_pop(is_weekend) IS NULL OR var_pop(month) IS NULL THEN NULL
                 ELSE corr(is_weekend, month) END AS corr
    FROM v
    UNION ALL
    SELECT 'is_weekend' AS col_x, 'request_count' AS col_y,
           CASE WHEN var_pop(is_weekend) = 0 OR var_pop(request_count) = 0 OR var_pop(is_weekend) IS NULL OR var_pop(request_count) IS NULL THEN NULL
                 ELSE corr(is_weekend, request_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'is_weekend' AS col_x, 'incident_count' AS col_y,
           CASE WHEN var_pop(is_weekend) = 0 OR var_pop(incident_count) = 0 OR var_pop(is_weekend) IS NULL OR var_pop(incident_count) IS NULL THEN NULL
                 ELSE corr(is_weekend, incident_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'year' AS col_x, 'is_weekend' AS col_y,
           CASE WHEN var_pop(year) = 0 OR var_pop(is_weekend) = 0 OR var_pop(year) IS NULL OR var_pop(is_weekend) IS NULL THEN NULL
                 ELSE corr(year, is_weekend) END AS corr
    FROM v
    UNION ALL
    SELECT 'year' AS col_x, 'year' AS col_y,
           CASE WHEN var_pop(year) = 0 OR var_pop(year) = 0 OR var_pop(year) IS NULL OR var_pop(year) IS NULL THEN NULL
                WHEN true THEN 1.0 ELSE corr(year, year) END AS corr
    FROM v
    UNION ALL
    SELECT 'year' AS col_x, 'month' AS col_y,
           CASE WHEN var_pop(year) = 0 OR var_pop(month) = 0 OR var_pop(year) IS NULL OR var_pop(month) IS NULL THEN NULL
                 ELSE corr(year, month) END AS corr
    FROM v
    UNION ALL
    SELECT 'year' AS col_x, 'request_count' AS col_y,
           CASE WHEN var_pop(year) = 0 OR var_pop(request_count) = 0 OR var_pop(year) IS NULL OR var_pop(request_count) IS NULL THEN NULL
                 ELSE corr(year, request_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'year' AS col_x, 'incident_count' AS col_y,
           CASE WHEN var_pop(year) = 0 OR var_pop(incident_count) = 0 OR var_pop(year) IS NULL OR var_pop(incident_count) IS NULL THEN NULL
                 ELSE corr(year, incident_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'month' AS col_x, 'is_weekend' AS col_y,
           CASE WHEN var_pop(month) = 0 OR var_pop(is_weekend) = 0 OR var_pop(month) IS NULL OR var_pop(is_weekend) IS NULL THEN NULL
                 ELSE corr(month, is_weekend) END AS corr
    FROM v
    UNION ALL
    SELECT 'month' AS col_x, 'year' AS col_y,
           CASE WHEN var_pop(month) = 0 OR var_pop(year) = 0 OR var_pop(month) IS NULL OR var_pop(year) IS NULL THEN NULL
                 ELSE corr(month, year) END AS corr
    FROM v
    UNION ALL
    SELECT 'month' AS col_x, 'month' AS col_y,
           CASE WHEN var_pop(month) = 0 OR var_pop(month) = 0 OR var_pop(month) IS NULL OR var_pop(month) IS NULL THEN NULL
                WHEN true THEN 1.0 ELSE corr(month, month) END AS corr
    FROM v
    UNION ALL
    SELECT 'month' AS col_x, 'request_count' AS col_y,
           CASE WHEN var_pop(month) = 0 OR var_pop(request_count) = 0 OR var_pop(month) IS NULL OR var_pop(request_count) IS NULL THEN NULL
                 ELSE corr(month, request_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'month' AS col_x, 'incident_count' AS col_y,
           CASE WHEN var_pop(month) = 0 OR var_pop(incident_count) = 0 OR var_pop(month) IS NULL OR var_pop(incident_count) IS NULL THEN NULL
                 ELSE corr(month, incident_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'request_count' AS col_x, 'is_weekend' AS col_y,
           CASE WHEN var_pop(request_count) = 0 OR var_pop(is_weekend) = 0 OR var_pop(request_count) IS NULL OR var_pop(is_weekend) IS NULL THEN NULL
                 ELSE corr(request_count, is_weekend) END AS corr
    FROM v
    UNION ALL
    SELECT 'request_count' AS col_x, 'year' AS col_y,
           CASE WHEN var_pop(request_count) = 0 OR var_pop(year) = 0 OR var_pop(request_count) IS NULL OR var_pop(year) IS NULL THEN NULL
                 ELSE corr(request_count, year) END AS corr
    FROM v
    UNION ALL
    SELECT 'request_count' AS col_x, 'month' AS col_y,
           CASE WHEN var_pop(request_count) = 0 OR var_pop(month) = 0 OR var_pop(request_count) IS NULL OR var_pop(month) IS NULL THEN NULL
                 ELSE corr(request_count, month) END AS corr
    FROM v
    UNION ALL
    SELECT 'request_count' AS col_x, 'request_count' AS col_y,
           CASE WHEN var_pop(request_count) = 0 OR var_pop(request_count) = 0 OR var_pop(request_count) IS NULL OR var_pop(request_count) IS NULL THEN NULL
                WHEN true THEN 1.0 ELSE corr(request_count, request_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'request_count' AS col_x, 'incident_count' AS col_y,
           CASE WHEN var_pop(request_count) = 0 OR var_pop(incident_count) = 0 OR var_pop(request_count) IS NULL OR var_pop(incident_count) IS NULL THEN NULL
                 ELSE corr(request_count, incident_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'incident_count' AS col_x, 'is_weekend' AS col_y,
           CASE WHEN var_pop(incident_count) = 0 OR var_pop(is_weekend) = 0 OR var_pop(incident_count) IS NULL OR var_pop(is_weekend) IS NULL THEN NULL
                 ELSE corr(incident_count, is_weekend) END AS corr
    FROM v
    UNION ALL
    SELECT 'incident_count' AS col_x, 'year' AS col_y,
           CASE WHEN var_pop(incident_count) = 0 OR var_pop(year) = 0 OR var_pop(incident_count) IS NULL OR var_pop(year) IS NULL THEN NULL
                 ELSE corr(incident_count, year) END AS corr
    FROM v
    UNION ALL
    SELECT 'incident_count' AS col_x, 'month' AS col_y,
           CASE WHEN var_pop(incident_count) = 0 OR var_pop(month) = 0 OR var_pop(incident_count) IS NULL OR var_pop(month) IS NULL THEN NULL
                 ELSE corr(incident_count, month) END AS corr
    FROM v
    UNION ALL
    SELECT 'incident_count' AS col_x, 'request_count' AS col_y,
           CASE WHEN var_pop(incident_count) = 0 OR var_pop(request_count) = 0 OR var_pop(incident_count) IS NULL OR var_pop(request_count) IS NULL THEN NULL
                 ELSE corr(incident_count, request_count) END AS corr
    FROM v
    UNION ALL
    SELECT 'incident_count' AS col_x, 'incident_count' AS col_y,
           CASE WHEN var_pop(incident_count) = 0 OR var_pop(incident_count) = 0 OR var_pop(incident_count) IS NULL OR var_pop(incident_count) IS NULL THEN NULL
                WHEN true THEN 1.0 ELSE corr(incident_count, incident_count) END AS corr
    FROM v
