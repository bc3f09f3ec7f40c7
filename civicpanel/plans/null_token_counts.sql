-- Per text column of both feeds: true nulls, exact missing-data tokens, their sum.
WITH c AS (
    SELECT 'service_requests' AS table_name, 'agency' AS column_name,
           count(*) FILTER (WHERE "agency" IS NULL) AS nulls,
           count(*) FILTER (WHERE "agency" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'complaint_type' AS column_name,
           count(*) FILTER (WHERE "complaint_type" IS NULL) AS nulls,
           count(*) FILTER (WHERE "complaint_type" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'descriptor' AS column_name,
           count(*) FILTER (WHERE "descriptor" IS NULL) AS nulls,
           count(*) FILTER (WHERE "descriptor" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'incident_zip' AS column_name,
           count(*) FILTER (WHERE "incident_zip" IS NULL) AS nulls,
           count(*) FILTER (WHERE "incident_zip" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'incident_address' AS column_name,
           count(*) FILTER (WHERE "incident_address" IS NULL) AS nulls,
           count(*) FILTER (WHERE "incident_address" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'city' AS column_name,
           count(*) FILTER (WHERE "city" IS NULL) AS nulls,
           count(*) FILTER (WHERE "city" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'borough' AS column_name,
           count(*) FILTER (WHERE "borough" IS NULL) AS nulls,
           count(*) FILTER (WHERE "borough" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'status' AS column_name,
           count(*) FILTER (WHERE "status" IS NULL) AS nulls,
           count(*) FILTER (WHERE "status" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'open_data_channel_type' AS column_name,
           count(*) FILTER (WHERE "open_data_channel_type" IS NULL) AS nulls,
           count(*) FILTER (WHERE "open_data_channel_type" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM service_requests
    UNION ALL
    SELECT 'arrests' AS table_name, 'pd_desc' AS column_name,
           count(*) FILTER (WHERE "pd_desc" IS NULL) AS nulls,
           count(*) FILTER (WHERE "pd_desc" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'ofns_desc' AS column_name,
           count(*) FILTER (WHERE "ofns_desc" IS NULL) AS nulls,
           count(*) FILTER (WHERE "ofns_desc" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'law_code' AS column_name,
           count(*) FILTER (WHERE "law_code" IS NULL) AS nulls,
           count(*) FILTER (WHERE "law_code" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'law_cat_cd' AS column_name,
           count(*) FILTER (WHERE "law_cat_cd" IS NULL) AS nulls,
           count(*) FILTER (WHERE "law_cat_cd" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'arrest_boro' AS column_name,
           count(*) FILTER (WHERE "arrest_boro" IS NULL) AS nulls,
           count(*) FILTER (WHERE "arrest_boro" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'age_group' AS column_name,
           count(*) FILTER (WHERE "age_group" IS NULL) AS nulls,
           count(*) FILTER (WHERE "age_group" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'perp_sex' AS column_name,
           count(*) FILTER (WHERE "perp_sex" IS NULL) AS nulls,
           count(*) FILTER (WHERE "perp_sex" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'perp_race' AS column_name,
           count(*) FILTER (WHERE "perp_race" IS NULL) AS nulls,
           count(*) FILTER (WHERE "perp_race" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'lon_lat' AS column_name,
           count(*) FILTER (WHERE "lon_lat" IS NULL) AS nulls,
           count(*) FILTER (WHERE "lon_lat" IN ('', 'N/A', 'NA', 'NULL', '(null)')) AS tokens
    FROM arrests
)
SELECT table_name, column_name, CAST(nulls AS BIGINT) AS nulls, CAST(tokens AS BIGINT) AS tokens,
       CAST(nulls + tokens AS BIGINT) AS missing
FROM c
