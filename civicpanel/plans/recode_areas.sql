-- Arrest borough letters mapped through the code dictionary; unmatched pass through.
SELECT a.arrest_key, a.arrest_boro, coalesce(c.borough, a.arrest_boro) AS area
FROM arrests a LEFT JOIN borough_codes c ON a.arrest_boro = c.code
