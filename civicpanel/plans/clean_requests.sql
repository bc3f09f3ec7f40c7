-- Cleaned requests: every raw row, typed day, null text filled with 'Unknown'.
WITH req AS (
    SELECT unique_key, CAST(created_date AS DATE) AS event_day, closed_date,
           coalesce(complaint_type, 'Unknown') AS complaint_type,
           coalesce(borough, 'Unknown') AS area
    FROM service_requests
)
SELECT * FROM req
