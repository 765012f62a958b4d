-- Per requested city: requests, rate-limited and other failed answers, shares.
WITH o AS (
    SELECT DISTINCT request_id, city_id,
        CASE WHEN status_code IS NULL THEN 'transport_error'
             WHEN status_code = 429 THEN 'rate_limited'
             WHEN status_code >= 400 THEN 'http_error'
             WHEN body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b') THEN 'ok'
             ELSE 'invalid_json' END AS outcome
    FROM fetch_responses
)
SELECT city_id, count(*) AS requests,
    count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited,
    count(*) FILTER (WHERE outcome NOT IN ('ok', 'rate_limited')) AS failed,
    (count(*) FILTER (WHERE outcome = 'rate_limited'))::DOUBLE / count(*) AS rate_limited_share,
    (count(*) FILTER (WHERE outcome NOT IN ('ok', 'rate_limited')))::DOUBLE / count(*) AS failed_share
FROM o GROUP BY city_id
