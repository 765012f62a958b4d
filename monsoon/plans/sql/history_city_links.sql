-- Catalogue candidates of each stored city by country and normalised name.
WITH h AS (
    SELECT region, city_name, country, count(*) AS observations, lower(trim(regexp_replace(nfc_normalize(city_name[:100]), '\s+', ' ', 'g'))) AS k
    FROM weather_history GROUP BY 1, 2, 3
), c AS (
    SELECT city_id, country_name AS country, lower(trim(regexp_replace(nfc_normalize(name[:100]), '\s+', ' ', 'g'))) AS k
    FROM city_catalog JOIN region_codes ON country_code = city_catalog.country WHERE name IS NOT NULL
)
SELECT h.region, h.city_name, h.country, h.observations, count(c.city_id) AS candidates, CASE WHEN count(c.city_id) = 1 THEN min(c.city_id) END AS city_id
FROM h LEFT JOIN c ON c.country = h.country AND c.k = h.k GROUP BY 1, 2, 3, 4
