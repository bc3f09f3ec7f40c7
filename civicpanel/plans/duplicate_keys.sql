-- Keys held by several raw rows, with the number of distinct full rows among them.
WITH rd AS (SELECT DISTINCT * FROM service_requests),
ad AS (SELECT DISTINCT * FROM arrests),
rc AS (SELECT unique_key AS key_value, count(*) AS row_count FROM service_requests
       WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1),
ac AS (SELECT arrest_key AS key_value, count(*) AS row_count FROM arrests
       WHERE arrest_key IS NOT NULL GROUP BY arrest_key HAVING count(*) > 1),
rdc AS (SELECT unique_key AS key_value, count(*) AS distinct_rows FROM rd GROUP BY unique_key),
adc AS (SELECT arrest_key AS key_value, count(*) AS distinct_rows FROM ad GROUP BY arrest_key)
SELECT 'requests' AS feed, rc.key_value, rc.row_count, rdc.distinct_rows
FROM rc JOIN rdc ON rc.key_value = rdc.key_value
UNION ALL
SELECT 'incidents' AS feed, ac.key_value, ac.row_count, adc.distinct_rows
FROM ac JOIN adc ON ac.key_value = adc.key_value
