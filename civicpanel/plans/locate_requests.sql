-- Requests without a position, with the donor nearest by house number on the same or nearly the same street.
WITH l AS (
    SELECT unique_key, latitude, longitude, borough,
           regexp_replace(trim(upper(incident_address), ' '), ' +', ' ', 'g') AS text, left(incident_zip, 5) AS zip,
           coalesce(latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS known
    FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY loaded_at DESC) AS rn
        FROM service_requests WHERE unique_key IS NOT NULL
    )
    WHERE rn = 1
),
a AS (
    SELECT *, CAST(regexp_extract(text, '^([0-9]{1,9}) (.+)$', 1) AS INT) AS house,
           regexp_extract(text, '^([0-9]{1,9}) (.+)$', 2) AS street
    FROM l WHERE regexp_full_match(text, '[0-9]{1,9} .+') AND regexp_full_match(zip, '[0-9]{5}')
),
m AS (
    SELECT w.unique_key, arg_min(
        {'k': d.unique_key, 'lat': d.latitude, 'lon': d.longitude, 'b': d.borough},
        (CAST(w.street <> d.street AS INT), abs(w.house - d.house), d.unique_key)) AS donor
    FROM a w JOIN a d ON NOT w.known AND d.known AND w.zip = d.zip AND (w.street = d.street OR (
        levenshtein(w.street, d.street) = 1
        AND regexp_replace(w.street, '[^0-9]', '', 'g') = regexp_replace(d.street, '[^0-9]', '', 'g')))
    GROUP BY w.unique_key
)
SELECT l.unique_key, donor.k AS donor_key, donor.lat AS latitude, donor.lon AS longitude, donor.b AS borough
FROM l LEFT JOIN m USING (unique_key) WHERE NOT known
