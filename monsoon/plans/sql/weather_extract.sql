-- Successful answers of assigned cities as messages to the city's topic.
WITH o AS (
    SELECT DISTINCT request_id, city_id, body FROM fetch_responses
    WHERE status_code IS NOT NULL AND status_code < 400
      AND body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b')
)
SELECT o.request_id, r.topic, encode(o.body) AS value
FROM o JOIN city_catalog c ON c.city_id = o.city_id JOIN region_codes r ON r.country_code = c.country
WHERE c.name IS NOT NULL
