-- Catalogue entries per defect.
WITH c AS (SELECT * FROM city_catalog), codes AS (SELECT country_code FROM region_codes)
SELECT 'null_name' AS issue, count(*) FILTER (WHERE name IS NULL) AS entries FROM c
UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM c
UNION ALL SELECT 'empty_country', count(*) FILTER (WHERE country = '') FROM c
UNION ALL SELECT 'unknown_country', count(*) FILTER (WHERE country IS NOT NULL AND country <> '' AND country NOT IN (SELECT * FROM codes)) FROM c
UNION ALL SELECT 'wrong_case_country', count(*) FILTER (WHERE country NOT IN (SELECT * FROM codes) AND upper(country) IN (SELECT * FROM codes)) FROM c
UNION ALL SELECT 'name_too_long', count(*) FILTER (WHERE length(name) > 100) FROM c
UNION ALL SELECT 'padded_name', count(*) FILTER (WHERE regexp_matches(name, '^\s|\s$')) FROM c
UNION ALL SELECT 'non_nfc_name', count(*) FILTER (WHERE name <> nfc_normalize(name)) FROM c
UNION ALL SELECT 'null_coord', count(*) FILTER (WHERE coord IS NULL) FROM c
