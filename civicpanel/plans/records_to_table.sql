-- Portal records whose body is a JSON object, as typed request columns.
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
)
SELECT * FROM parsed
