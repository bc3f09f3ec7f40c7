-- Grid cells in and around which arrests crowd, linked to spots, with the requests made in them.
WITH RECURSIVE p AS (
    SELECT DISTINCT arrest_key, latitude AS lat, longitude AS lon FROM arrests
    WHERE latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude)
),
a AS (
    SELECT CAST(floor(round(lat * 1000000) / 2000) AS BIGINT) AS y, CAST(floor(round(lon * 1000000) / 2000) AS BIGINT) AS x,
           count(*) AS n
    FROM p GROUP BY ALL
),
q AS (
    SELECT CAST(floor(round(latitude * 1000000) / 2000) AS BIGINT) AS y,
           CAST(floor(round(longitude * 1000000) / 2000) AS BIGINT) AS x, count(*) AS n
    FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY loaded_at DESC) AS rn
        FROM service_requests WHERE unique_key IS NOT NULL
    )
    WHERE rn = 1 AND latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude)
    GROUP BY ALL
),
hot AS (
    SELECT a.y + i.i AS y, a.x + j.j AS x FROM a, (VALUES (-1), (0), (1)) i(i), (VALUES (-1), (0), (1)) j(j)
    GROUP BY ALL HAVING sum(n) >= 3 AND sum(n) * 500 >= (SELECT count(*) FROM p)
),
reach AS (
    SELECT y, x, y AS ry, x AS rx FROM hot
    UNION
    SELECT reach.y, reach.x, hot.y, hot.x FROM reach JOIN hot ON abs(hot.y - reach.ry) <= 1 AND abs(hot.x - reach.rx) <= 1
),
spots AS (
    SELECT reach.y, reach.x, min((ry, rx)) AS lowest, sum(coalesce(a.n, 0)) AS total
    FROM reach LEFT JOIN a ON a.y = ry AND a.x = rx GROUP BY ALL
)
SELECT s.y AS lat_cell, s.x AS lon_cell, dense_rank() OVER (ORDER BY total DESC, lowest) AS spot,
       coalesce(a.n, 0) AS arrest_count, coalesce(q.n, 0) AS request_count, CAST(total AS BIGINT) AS spot_arrests
FROM spots s LEFT JOIN a ON a.y = s.y AND a.x = s.x LEFT JOIN q ON q.y = s.y AND q.x = s.x
