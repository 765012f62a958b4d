-- Assigned catalogue cities with no valid observation in the feed.
SELECT c.city_id, c.name, c.country, r.topic
FROM city_catalog c JOIN region_codes r ON r.country_code = c.country
WHERE c.name IS NOT NULL
  AND c.city_id NOT IN (SELECT city_id FROM decoded WHERE reason IS NULL AND city_id IS NOT NULL)
