-- The latest landed version of each request.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY unique_key
        ORDER BY loaded_at DESC, created_date DESC NULLS LAST, closed_date DESC NULLS LAST,
                 agency DESC NULLS LAST, complaint_type DESC NULLS LAST, descriptor DESC NULLS LAST,
                 incident_zip DESC NULLS LAST, incident_address DESC NULLS LAST, city DESC NULLS LAST,
                 borough DESC NULLS LAST, status DESC NULLS LAST, open_data_channel_type DESC NULLS LAST,
                 latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
    FROM service_requests WHERE unique_key IS NOT NULL
) WHERE rn = 1
