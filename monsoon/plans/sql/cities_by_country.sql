-- Catalogue cities of country code 'VN', exact match.
SELECT city_id, name FROM city_catalog WHERE name IS NOT NULL AND country = 'VN'
