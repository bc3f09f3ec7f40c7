-- The successive states of each request, from landed rows and fetched records.
WITH p AS (
    SELECT fetched_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM api_records
),
v AS (
    SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, incident_zip, incident_address, city,
           borough, status, open_data_channel_type, latitude, longitude, loaded_at AS seen, 0 AS api
    FROM service_requests
    UNION ALL
    SELECT TRY_CAST(b->>'unique_key' AS BIGINT), TRY_CAST(b->>'created_date' AS TIMESTAMP), TRY_CAST(b->>'closed_date' AS TIMESTAMP),
           b->>'agency', b->>'complaint_type', b->>'descriptor', b->>'incident_zip', b->>'incident_address', b->>'city',
           b->>'borough', b->>'status', b->>'open_data_channel_type',
           TRY_CAST(b->>'$.location.latitude' AS DOUBLE), TRY_CAST(b->>'$.location.longitude' AS DOUBLE), fetched_at, 1
    FROM p WHERE b IS NOT NULL
),
u AS (
    SELECT * FROM v WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, seen ORDER BY api DESC) = 1
),
s AS (
    SELECT *, (created_date, closed_date, agency, complaint_type, descriptor, incident_zip, incident_address, city, borough,
               status, open_data_channel_type) AS texts,
           lag(seen) OVER w AS before, lag(texts) OVER w AS old, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
    FROM u WINDOW w AS (PARTITION BY unique_key ORDER BY seen)
),
g AS (
    SELECT *, CAST(before IS NULL OR texts IS DISTINCT FROM old
                   OR NOT (latitude IS NOT DISTINCT FROM lat OR coalesce(abs(latitude - lat) <= 0.0000010001, false))
                   OR NOT (longitude IS NOT DISTINCT FROM lon OR coalesce(abs(longitude - lon) <= 0.0000010001, false)) AS INT) AS new
    FROM s
),
n AS (SELECT *, sum(new) OVER (PARTITION BY unique_key ORDER BY seen) AS state FROM g),
f AS (SELECT *, min(seen) OVER (PARTITION BY unique_key, state) AS valid_from FROM n
      QUALIFY row_number() OVER (PARTITION BY unique_key, state ORDER BY seen DESC) = 1)
SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, incident_zip, incident_address, city, borough,
       status, open_data_channel_type, latitude, longitude, valid_from,
       lead(valid_from) OVER (PARTITION BY unique_key ORDER BY state) AS valid_to
FROM f
