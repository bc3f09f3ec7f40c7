-- Per arrest: requests within 500 m, made in the week before and in the week after its day.
WITH r AS (
    SELECT latitude AS lat, longitude AS lon, CAST(created_date AS DATE) AS day FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY loaded_at DESC) AS rn
        FROM service_requests WHERE unique_key IS NOT NULL
    )
    WHERE rn = 1 AND created_date IS NOT NULL AND latitude <> 0 AND longitude <> 0
      AND NOT isnan(latitude) AND NOT isnan(longitude)
),
a AS (
    SELECT DISTINCT arrest_key, CAST(arrest_date AS DATE) AS day, latitude AS lat, longitude AS lon FROM arrests
),
near AS (
    SELECT a.arrest_key, count(*) FILTER (WHERE r.day < a.day) AS b, count(*) FILTER (WHERE r.day > a.day) AS f
    FROM a JOIN r ON r.day BETWEEN a.day - 7 AND a.day + 7
     AND 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(r.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - a.lon) / 2), 2)))) <= 500
    WHERE a.lat <> 0 AND a.lon <> 0 AND NOT isnan(a.lat) AND NOT isnan(a.lon)
    GROUP BY a.arrest_key
)
SELECT a.arrest_key, a.day AS event_day,
       CASE WHEN a.day IS NOT NULL AND a.lat <> 0 AND a.lon <> 0 AND NOT isnan(a.lat) AND NOT isnan(a.lon)
            THEN coalesce(near.b, 0) END AS requests_before,
       CASE WHEN a.day IS NOT NULL AND a.lat <> 0 AND a.lon <> 0 AND NOT isnan(a.lat) AND NOT isnan(a.lon)
            THEN coalesce(near.f, 0) END AS requests_after
FROM a LEFT JOIN near ON near.arrest_key = a.arrest_key
