-- Arrest borough codes that are not exactly a dictionary code, null included.
SELECT arrest_boro, count(*) AS row_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM arrests) AS share
FROM arrests
WHERE arrest_boro IS NULL
   OR arrest_boro NOT IN (SELECT code FROM borough_codes WHERE code IS NOT NULL)
GROUP BY arrest_boro
