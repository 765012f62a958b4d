-- Request parameters of each assigned city.
SELECT c.city_id, r.topic, c.name || ',' || c.country AS q, 'en' AS lang
FROM city_catalog c JOIN region_codes r ON r.country_code = c.country
WHERE c.name IS NOT NULL
