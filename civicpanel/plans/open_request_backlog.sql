-- Per borough and calendar day: requests opened, closed and still open at the end of the day.
WITH r AS (
    SELECT coalesce(borough, 'Unknown') AS area, CAST(created_date AS DATE) AS o,
           CASE WHEN closed_date < created_date THEN CAST(created_date AS DATE) ELSE CAST(closed_date AS DATE) END AS c
    FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY loaded_at DESC) AS rn
        FROM service_requests WHERE unique_key IS NOT NULL
    )
    WHERE rn = 1 AND created_date IS NOT NULL
),
d AS (
    SELECT area, CAST(unnest(generate_series(min(o), (SELECT max(o) FROM r), INTERVAL 1 DAY)) AS DATE) AS event_day
    FROM r GROUP BY area
),
o AS (SELECT area, o AS event_day, count(*) AS opened FROM r GROUP BY ALL),
c AS (SELECT area, c AS event_day, count(*) AS closed FROM r WHERE c IS NOT NULL GROUP BY ALL)
SELECT area, event_day, coalesce(opened, 0) AS opened, coalesce(closed, 0) AS closed,
       CAST(sum(coalesce(opened, 0) - coalesce(closed, 0)) OVER (PARTITION BY area ORDER BY event_day) AS BIGINT) AS open_requests
FROM d LEFT JOIN o USING (area, event_day) LEFT JOIN c USING (area, event_day)
