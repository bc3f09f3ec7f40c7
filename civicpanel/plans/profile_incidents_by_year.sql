-- Per year of arrest, without the unused columns: rows, keys, columns, range and nulls.
SELECT CAST(year(arrest_date) AS INTEGER) AS year,
       count(*) AS row_count,
       count(arrest_key) AS key_count,
       CAST(12 AS INTEGER) AS column_count,
       ['arrest_key', 'arrest_date', 'pd_cd', 'pd_desc', 'ofns_desc', 'law_code', 'law_cat_cd', 'arrest_boro', 'arrest_precinct', 'jurisdiction_code', 'age_group', 'perp_sex'] AS column_names,
       min(arrest_date) AS min_date,
       max(arrest_date) AS max_date,
       MAP {
        'arrest_key': CAST(count(*) FILTER (WHERE "arrest_key" IS NULL) AS BIGINT),
        'arrest_date': CAST(count(*) FILTER (WHERE "arrest_date" IS NULL) AS BIGINT),
        'pd_cd': CAST(count(*) FILTER (WHERE "pd_cd" IS NULL) AS BIGINT),
        'pd_desc': CAST(count(*) FILTER (WHERE "pd_desc" IS NULL) AS BIGINT),
        'ofns_desc': CAST(count(*) FILTER (WHERE "ofns_desc" IS NULL) AS BIGINT),
        'law_code': CAST(count(*) FILTER (WHERE "law_code" IS NULL) AS BIGINT),
        'law_cat_cd': CAST(count(*) FILTER (WHERE "law_cat_cd" IS NULL) AS BIGINT),
        'arrest_boro': CAST(count(*) FILTER (WHERE "arrest_boro" IS NULL) AS BIGINT),
        'arrest_precinct': CAST(count(*) FILTER (WHERE "arrest_precinct" IS NULL) AS BIGINT),
        'jurisdiction_code': CAST(count(*) FILTER (WHERE "jurisdiction_code" IS NULL) AS BIGINT),
        'age_group': CAST(count(*) FILTER (WHERE "age_group" IS NULL) AS BIGINT),
        'perp_sex': CAST(count(*) FILTER (WHERE "perp_sex" IS NULL) AS BIGINT)
       } AS null_counts
FROM arrests
GROUP BY year(arrest_date)
