-- Page 1 (offset 0, 50,000 rows) of July 2016 in (unique_key, loaded_at) order.
WITH m AS (
    SELECT *, row_number() OVER (ORDER BY unique_key, loaded_at) AS position
    FROM service_requests
    WHERE created_date >= TIMESTAMP '2016-07-01 00:00:00' AND created_date < TIMESTAMP '2016-08-01 00:00:00'
)
SELECT unique_key, created_date, closed_date, agency, complaint_type, descriptor, incident_zip, incident_address, city, borough, status, open_data_channel_type, latitude, longitude, loaded_at, CAST(position AS BIGINT) AS position
FROM m WHERE position > 0 AND position <= 50000
