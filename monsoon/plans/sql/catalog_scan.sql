-- Catalogue entries with a name and a country, as stored.
SELECT city_id, name, country FROM city_catalog WHERE name IS NOT NULL AND country IS NOT NULL
