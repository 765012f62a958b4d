-- Assigned cities in the order of their last successful answer, sixty a minute.
WITH ok AS (
    SELECT city_id, max(requested_at) AS last_ok FROM fetch_responses
    WHERE status_code < 400 AND body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b')
    GROUP BY 1
), placed AS (
    SELECT c.city_id, r.topic, ok.last_ok, row_number() OVER (ORDER BY ok.last_ok NULLS FIRST, c.city_id) AS position
    FROM city_catalog c JOIN region_codes r ON r.country_code = c.country LEFT JOIN ok ON ok.city_id = c.city_id
    WHERE c.name IS NOT NULL
)
SELECT *, (position - 1) // 60 AS minute FROM placed
