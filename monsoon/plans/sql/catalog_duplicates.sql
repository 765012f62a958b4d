-- (code, normalised name) pairs shared by two or more catalogue entries.
WITH k AS (
    SELECT city_id, upper(trim(country)) AS code,
        lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))) AS norm_name
    FROM city_catalog WHERE name IS NOT NULL AND country IS NOT NULL
)
SELECT code, norm_name, count(*) AS entries, list_sort(list(city_id)) AS city_ids
FROM k GROUP BY 1, 2 HAVING count(*) >= 2
