-- Requests and distinct cities per topic and outcome.
WITH o AS (
    SELECT DISTINCT request_id, city_id,
        CASE WHEN status_code IS NULL THEN 'transport_error'
             WHEN status_code = 429 THEN 'rate_limited'
             WHEN status_code >= 400 THEN 'http_error'
             WHEN body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b') THEN 'ok'
             ELSE 'invalid_json' END AS outcome
    FROM fetch_responses
), a AS (
    SELECT c.city_id, r.topic FROM city_catalog c JOIN region_codes r ON r.country_code = c.country WHERE c.name IS NOT NULL
)
SELECT coalesce(a.topic, 'unassigned') AS topic, o.outcome, count(*) AS requests, count(DISTINCT o.city_id) AS cities
FROM o LEFT JOIN a USING (city_id) GROUP BY 1, 2
