-- Per feed and month: rows landed before 2022, their estimated final number, and the final number.
WITH e AS (
    SELECT 'requests' AS feed, created_date AS t, loaded_at AS l FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY loaded_at) AS rn FROM service_requests
    ) WHERE rn = 1 AND created_date IS NOT NULL
    UNION ALL
    SELECT 'incidents', arrest_date, min(loaded_at) FROM arrests WHERE arrest_date IS NOT NULL GROUP BY arrest_key, arrest_date
),
r AS (
    SELECT feed, (year(t) - 2010) * 12 + month(t) - 1 AS m,
           greatest(0, (year(l) - year(t)) * 12 + month(l) - month(t)) AS age, l < TIMESTAMP '2022-01-01' AS landed
    FROM e
),
months AS (SELECT feed, m FROM (SELECT DISTINCT feed FROM e), range(144) s(m)),
c AS (
    SELECT months.feed, months.m, k, count(*) FILTER (WHERE landed AND age <= k) AS c
    FROM months JOIN range(144) s(k) ON k <= 143 - months.m LEFT JOIN r ON r.feed = months.feed AND r.m = months.m
    GROUP BY ALL
),
f AS (
    SELECT a.feed, a.k, CASE WHEN sum(a.c) = 0 THEN 1.0 ELSE sum(b.c) / CAST(sum(a.c) AS DOUBLE) END AS factor
    FROM c a JOIN c b ON a.feed = b.feed AND a.m = b.m AND b.k = a.k + 1
    GROUP BY ALL
)
SELECT months.feed, CAST(2010 + months.m // 12 AS INT) AS year, CAST(months.m % 12 + 1 AS INT) AS month, c.c AS landed_count,
       c.c * coalesce((SELECT product(factor) FROM f WHERE f.feed = months.feed AND f.k >= 143 - months.m), 1.0) AS estimated_count,
       (SELECT count(*) FROM r WHERE r.feed = months.feed AND r.m = months.m) AS final_count
FROM months JOIN c ON c.feed = months.feed AND c.m = months.m AND c.k = 143 - months.m
