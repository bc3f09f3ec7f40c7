-- One row per (raw arrest, failed rule) with the offending value.
SELECT arrest_key, loaded_at, 'missing_day' AS rule, strftime(arrest_date, '%Y-%m-%d') AS value
FROM arrests
WHERE arrest_date IS NULL OR CAST(arrest_date AS DATE) < DATE '2010-01-01'
   OR CAST(arrest_date AS DATE) > DATE '2022-12-31'
UNION ALL
SELECT arrest_key, loaded_at, 'unmapped_area' AS rule, arrest_boro AS value
FROM arrests
WHERE arrest_boro IS NULL
   OR arrest_boro NOT IN (SELECT code FROM borough_codes WHERE code IS NOT NULL)
