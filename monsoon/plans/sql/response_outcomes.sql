-- Outcome of each distinct logged request.
SELECT DISTINCT request_id, city_id,
    CASE WHEN status_code IS NULL THEN 'transport_error'
         WHEN status_code = 429 THEN 'rate_limited'
         WHEN status_code >= 400 THEN 'http_error'
         WHEN body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b') THEN 'ok'
         ELSE 'invalid_json' END AS outcome
FROM fetch_responses
