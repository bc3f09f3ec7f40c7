-- Current state per request: the newest of landed copies and fetched records, fetched winning ties.
WITH parsed AS (
    SELECT fetch_id, fetched_at,
           TRY_CAST(body ->> 'unique_key' AS BIGINT) AS unique_key,
           TRY_CAST(body ->> 'created_date' AS TIMESTAMP) AS created_date,
           TRY_CAST(body ->> 'closed_date' AS TIMESTAMP) AS closed_date,
           body ->> 'agency' AS agency,
           body ->> 'complaint_type' AS complaint_type,
           body ->> 'descriptor' AS descriptor,
           body ->> 'incident_zip' AS incident_zip,
           body ->> 'incident_address' AS incident_address,
           body ->> 'city' AS city,
           body ->> 'borough' AS borough,
           body ->> 'status' AS status,
           body ->> 'open_data_channel_type' AS open_data_channel_type,
           TRY_CAST(body -> 'location' ->> 'latitude' AS DOUBLE) AS latitude,
           TRY_CAST(body -> 'location' ->> 'longitude' AS DOUBLE) AS longitude
    FROM (SELECT fetch_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM api_records)
    WHERE json_type(body) = 'OBJECT'
),
cand AS (
    SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, incident_zip, incident_address, city, borough, status, open_data_channel_type, latitude, longitude, loaded_at AS version_at, 'landed' AS source, 0 AS source_rank FROM service_requests
    UNION ALL
    SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, incident_zip, incident_address, city, borough, status, open_data_channel_type, latitude, longitude, fetched_at AS version_at, 'api' AS source, 1 AS source_rank FROM parsed
    WHERE unique_key IS NOT NULL
)
SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, incident_zip, incident_address, city, borough, status, open_data_channel_type, latitude, longitude, version_at, source FROM (
    SELECT *, row_number() OVER (
        PARTITION BY unique_key
        ORDER BY version_at DESC, source_rank DESC, created_date DESC NULLS LAST, closed_date DESC NULLS LAST,
                 agency DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST,
                 incident_zip DESC NULLS LAST, incident_address DESC NULLS LAST, city DESC NULLS LAST,
                 borough DESC NULLS LAST, status DESC NULLS LAST, open_data_channel_type DESC NULLS LAST,
                 latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM cand
) WHERE rn = 1
