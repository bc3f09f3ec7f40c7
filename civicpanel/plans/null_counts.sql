-- True nulls per column of the four raw tables.
WITH c AS (
    SELECT 'service_requests' AS table_name, 'unique_key' AS column_name, count(*) FILTER (WHERE "unique_key" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'created_date' AS column_name, count(*) FILTER (WHERE "created_date" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'closed_date' AS column_name, count(*) FILTER (WHERE "closed_date" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'agency' AS column_name, count(*) FILTER (WHERE "agency" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'complaint_type' AS column_name, count(*) FILTER (WHERE "complaint_type" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'descriptor' AS column_name, count(*) FILTER (WHERE "descriptor" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'incident_zip' AS column_name, count(*) FILTER (WHERE "incident_zip" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'incident_address' AS column_name, count(*) FILTER (WHERE "incident_address" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'borough' AS column_name, count(*) FILTER (WHERE "borough" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'open_data_channel_type' AS column_name, count(*) FILTER (WHERE "open_data_channel_type" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'latitude' AS column_name, count(*) FILTER (WHERE "latitude" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'longitude' AS column_name, count(*) FILTER (WHERE "longitude" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'service_requests' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE "loaded_at" IS NULL) AS null_count, count(*) AS row_count FROM service_requests
    UNION ALL
    SELECT 'arrests' AS table_name, 'arrest_key' AS column_name, count(*) FILTER (WHERE "arrest_key" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'arrest_date' AS column_name, count(*) FILTER (WHERE "arrest_date" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'pd_cd' AS column_name, count(*) FILTER (WHERE "pd_cd" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'pd_desc' AS column_name, count(*) FILTER (WHERE "pd_desc" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'ky_cd' AS column_name, count(*) FILTER (WHERE "ky_cd" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'ofns_desc' AS column_name, count(*) FILTER (WHERE "ofns_desc" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'law_code' AS column_name, count(*) FILTER (WHERE "law_code" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'law_cat_cd' AS column_name, count(*) FILTER (WHERE "law_cat_cd" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'arrest_boro' AS column_name, count(*) FILTER (WHERE "arrest_boro" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'arrest_precinct' AS column_name, count(*) FILTER (WHERE "arrest_precinct" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'jurisdiction_code' AS column_name, count(*) FILTER (WHERE "jurisdiction_code" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'age_group' AS column_name, count(*) FILTER (WHERE "age_group" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'perp_sex' AS column_name, count(*) FILTER (WHERE "perp_sex" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'perp_race' AS column_name, count(*) FILTER (WHERE "perp_race" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'x_coord_cd' AS column_name, count(*) FILTER (WHERE "x_coord_cd" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'y_coord_cd' AS column_name, count(*) FILTER (WHERE "y_coord_cd" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'latitude' AS column_name, count(*) FILTER (WHERE "latitude" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'longitude' AS column_name, count(*) FILTER (WHERE "longitude" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'lon_lat' AS column_name, count(*) FILTER (WHERE "lon_lat" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'arrests' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE "loaded_at" IS NULL) AS null_count, count(*) AS row_count FROM arrests
    UNION ALL
    SELECT 'api_records' AS table_name, 'fetch_id' AS column_name, count(*) FILTER (WHERE "fetch_id" IS NULL) AS null_count, count(*) AS row_count FROM api_records
    UNION ALL
    SELECT 'api_records' AS table_name, 'fetched_at' AS column_name, count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_count, count(*) AS row_count FROM api_records
    UNION ALL
    SELECT 'api_records' AS table_name, 'query_year' AS column_name, count(*) FILTER (WHERE "query_year" IS NULL) AS null_count, count(*) AS row_count FROM api_records
    UNION ALL
    SELECT 'api_records' AS table_name, 'query_month' AS column_name, count(*) FILTER (WHERE "query_month" IS NULL) AS null_count, count(*) AS row_count FROM api_records
    UNION ALL
    SELECT 'api_records' AS table_name, 'page_offset' AS column_name, count(*) FILTER (WHERE "page_offset" IS NULL) AS null_count, count(*) AS row_count FROM api_records
    UNION ALL
    SELECT 'api_records' AS table_name, 'body' AS column_name, count(*) FILTER (WHERE "body" IS NULL) AS null_count, count(*) AS row_count FROM api_records
    UNION ALL
    SELECT 'landing_files' AS table_name, 'object_key' AS column_name, count(*) FILTER (WHERE "object_key" IS NULL) AS null_count, count(*) AS row_count FROM landing_files
    UNION ALL
    SELECT 'landing_files' AS table_name, 'bucket' AS column_name, count(*) FILTER (WHERE "bucket" IS NULL) AS null_count, count(*) AS row_count FROM landing_files
    UNION ALL
    SELECT 'landing_files' AS table_name, 'size_bytes' AS column_name, count(*) FILTER (WHERE "size_bytes" IS NULL) AS null_count, count(*) AS row_count FROM landing_files
    UNION ALL
    SELECT 'landing_files' AS table_name, 'last_modified' AS column_name, count(*) FILTER (WHERE "last_modified" IS NULL) AS null_count, count(*) AS row_count FROM landing_files
    UNION ALL
    SELECT 'landing_files' AS table_name, 'etag' AS column_name, count(*) FILTER (WHERE "etag" IS NULL) AS null_count, count(*) AS row_count FROM landing_files
    UNION ALL
    SELECT 'landing_files' AS table_name, 'header' AS column_name, count(*) FILTER (WHERE "header" IS NULL) AS null_count, count(*) AS row_count FROM landing_files
)
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       CAST(row_count AS BIGINT) AS row_count, null_count > 0 AS has_nulls
FROM c
