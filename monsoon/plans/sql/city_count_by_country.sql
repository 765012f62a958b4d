-- Catalogue cities per configured country and topic, zero included.
SELECT r.country_code, r.topic, count(c.city_id) AS cities
FROM region_codes r
LEFT JOIN city_catalog c ON c.country = r.country_code AND c.name IS NOT NULL
GROUP BY r.country_code, r.topic
