-- The messages the extract job publishes, as records: one per distinct
-- successful request of an assigned city, on the city's topic; the request
-- id rides in the offset column.
WITH o AS (
    SELECT DISTINCT request_id, city_id, body FROM fetch_responses
    WHERE status_code IS NOT NULL AND status_code < 400
      AND body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b')
)
SELECT r.topic, NULL::INTEGER AS "partition", o.request_id AS "offset", NULL::TIMESTAMPTZ AS "timestamp", encode(o.body) AS value
FROM o JOIN city_catalog c ON c.city_id = o.city_id JOIN region_codes r ON r.country_code = c.country
WHERE c.name IS NOT NULL
