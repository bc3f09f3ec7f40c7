-- Cleaned arrests: every raw row, typed day, borough letters recoded, nulls filled.
WITH inc AS (
    SELECT arrest_key, CAST(arrest_date AS DATE) AS event_day,
           coalesce(CASE arrest_boro
                        WHEN 'B' THEN 'BRONX' WHEN 'K' THEN 'BROOKLYN' WHEN 'M' THEN 'MANHATTAN'
                        WHEN 'Q' THEN 'QUEENS' WHEN 'S' THEN 'STATEN ISLAND'
                        ELSE arrest_boro END, 'Unknown') AS area,
           coalesce(pd_desc, 'Unknown') AS pd_desc
    FROM arrests
)
SELECT * FROM inc
