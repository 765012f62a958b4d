-- Cities whose latest request failed.
WITH o AS (
    SELECT DISTINCT request_id, city_id, requested_at,
        CASE WHEN status_code IS NULL THEN 'transport_error'
             WHEN status_code = 429 THEN 'rate_limited'
             WHEN status_code >= 400 THEN 'http_error'
             WHEN body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b') THEN 'ok'
             ELSE 'invalid_json' END AS outcome
    FROM fetch_responses
), last AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY requested_at DESC, request_id DESC) AS rn FROM o
)
SELECT city_id, request_id AS last_request_id, outcome AS last_outcome, requested_at AS last_requested_at
FROM last WHERE rn = 1 AND outcome <> 'ok'
