-- Per day and precinct: requests (by the precinct of their nearest arrest) and arrests.
WITH a AS (SELECT DISTINCT arrest_key, CAST(arrest_date AS DATE) AS day, arrest_precinct AS p, latitude AS lat, longitude AS lon FROM arrests),
spots AS (
    SELECT lat, lon, min(p) AS p FROM a
    WHERE lat <> 0 AND lon <> 0 AND NOT isnan(lat) AND NOT isnan(lon) GROUP BY lat, lon
),
r AS (
    SELECT unique_key, CAST(created_date AS DATE) AS day, latitude AS lat, longitude AS lon FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY loaded_at DESC) AS rn
        FROM service_requests WHERE unique_key IS NOT NULL
    )
    WHERE rn = 1 AND created_date IS NOT NULL
),
near AS (
    SELECT r.unique_key, arg_min(s.p, (CAST(round(1000 * 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - r.lat) / 2), 2)
         + cos(radians(r.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - r.lon) / 2), 2))))) AS BIGINT), s.p)) AS p
    FROM r JOIN spots s ON r.lat <> 0 AND r.lon <> 0 AND NOT isnan(r.lat) AND NOT isnan(r.lon)
    GROUP BY r.unique_key
),
both_feeds AS (
    SELECT day, near.p, 1 AS r, 0 AS i FROM r LEFT JOIN near USING (unique_key)
    UNION ALL SELECT day, p, 0, 1 FROM a WHERE day IS NOT NULL
)
SELECT day AS event_day, p AS precinct, CAST(sum(r) AS BIGINT) AS request_count, CAST(sum(i) AS BIGINT) AS incident_count
FROM both_feeds GROUP BY ALL
