-- Per year of creation: rows, keys, the six profiled columns, time range and nulls.
SELECT CAST(year(created_date) AS INTEGER) AS year,
       count(*) AS row_count,
       count(unique_key) AS key_count,
       CAST(6 AS INTEGER) AS column_count,
       ['unique_key', 'created_date', 'complaint_type', 'incident_zip', 'city', 'borough'] AS column_names,
       min(created_date) AS min_created,
       max(created_date) AS max_created,
       MAP {
        'unique_key': CAST(count(*) FILTER (WHERE "unique_key" IS NULL) AS BIGINT),
        'created_date': CAST(count(*) FILTER (WHERE "created_date" IS NULL) AS BIGINT),
        'complaint_type': CAST(count(*) FILTER (WHERE "complaint_type" IS NULL) AS BIGINT),
        'incident_zip': CAST(count(*) FILTER (WHERE "incident_zip" IS NULL) AS BIGINT),
        'city': CAST(count(*) FILTER (WHERE "city" IS NULL) AS BIGINT),
        'borough': CAST(count(*) FILTER (WHERE "borough" IS NULL) AS BIGINT)
       } AS null_counts
FROM service_requests
GROUP BY year(created_date)
