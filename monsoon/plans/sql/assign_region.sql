-- Usable catalogue cities of the configured countries, with their topic.
SELECT c.city_id, c.name, c.country, r.topic
FROM city_catalog c JOIN region_codes r ON r.country_code = c.country
WHERE c.name IS NOT NULL
