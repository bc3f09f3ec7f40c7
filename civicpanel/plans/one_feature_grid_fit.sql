-- Closed-form one-feature penalised fits of daily arrests on daily requests, 50 candidates.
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
c AS (SELECT CAST(request_count AS DOUBLE) AS x, CAST(coalesce(incident_count, 0) AS DOUBLE) AS y FROM panel),
m AS (
    SELECT avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
           avg(x * x) AS exx, avg(x * y) AS exy
    FROM c
),
grid AS (
    SELECT fi AS fit_intercept, CAST(lam AS DOUBLE) AS reg_param, CAST(a AS DOUBLE) AS elastic_net_param
    FROM (VALUES (true), (false)) t(fi),
         (VALUES (0.001), (0.01), (0.1), (1.0), (10.0)) l(lam),
         (VALUES (0.0), (0.25), (0.5), (0.75), (1.0)) e(a)
),
s AS (
    SELECT g.*, m.*,
           sign(CASE WHEN fit_intercept THEN cxy ELSE exy END)
             * greatest(abs(CASE WHEN fit_intercept THEN cxy ELSE exy END) - reg_param * elastic_net_param * sqrt(vx), 0)
             / (CASE WHEN fit_intercept THEN vx ELSE exx END + reg_param * (1 - elastic_net_param) * vx / sqrt(vy)) AS slope
    FROM grid g, m
),
b AS (SELECT *, CASE WHEN fit_intercept THEN my - slope * mx ELSE 0.0 END AS intercept FROM s),
r AS (
    SELECT b.fit_intercept, b.reg_param, b.elastic_net_param, b.slope, b.intercept, b.vx, b.vy,
           sqrt(avg((c.y - b.intercept - b.slope * c.x) * (c.y - b.intercept - b.slope * c.x))) AS rmse
    FROM b, c
    GROUP BY ALL
)
SELECT fit_intercept, reg_param, elastic_net_param,
       CASE WHEN vx > 0 AND vy > 0 THEN slope END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN intercept END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN rmse END AS rmse
FROM r
