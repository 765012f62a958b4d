-- Successful answers of assigned cities that no receipt shows as stored.
WITH o AS (
    SELECT DISTINCT request_id, city_id, body FROM fetch_responses
    WHERE status_code < 400 AND body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b')
), sent AS (
    SELECT request_id, count(*) AS attempts, count(published_at) AS arrived, arg_max_null(error, attempt) AS last_error
    FROM publish_receipts GROUP BY 1
)
SELECT o.request_id, r.topic, encode(o.body) AS value, coalesce(s.attempts, 0) AS attempts, s.last_error
FROM o JOIN city_catalog c ON c.city_id = o.city_id JOIN region_codes r ON r.country_code = c.country LEFT JOIN sent s ON s.request_id = o.request_id
WHERE c.name IS NOT NULL AND coalesce(s.arrived, 0) = 0
