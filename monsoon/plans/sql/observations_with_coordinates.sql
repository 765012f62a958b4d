-- Valid records with the catalogue city of the document's id and its coordinates.
SELECT d.topic, d."partition", d."offset", d.city_id, c.city_id IS NOT NULL AS matched, c.coord.lat AS lat, c.coord.lon AS lon
FROM decoded d LEFT JOIN city_catalog c ON c.city_id = d.city_id
WHERE d.reason IS NULL
