-- Cities, requests by outcome and silent cities per configured country.
WITH o AS (
    SELECT DISTINCT request_id, city_id, CASE
        WHEN status_code IS NULL THEN 'transport_error' WHEN status_code = 429 THEN 'rate_limited' WHEN status_code >= 400 THEN 'http_error'
        WHEN body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b') THEN 'ok' ELSE 'invalid_json' END AS outcome
    FROM fetch_responses
), c AS (
    SELECT city_id, country, count(o.request_id) AS requests, count(*) FILTER (WHERE outcome = 'ok') AS ok,
        count(*) FILTER (WHERE outcome = 'rate_limited') AS limited, count(*) FILTER (WHERE outcome = 'http_error') AS http,
        count(*) FILTER (WHERE outcome = 'transport_error') AS transport, count(*) FILTER (WHERE outcome = 'invalid_json') AS invalid
    FROM city_catalog LEFT JOIN o USING (city_id) WHERE name IS NOT NULL GROUP BY 1, 2
)
SELECT country_code, topic, count(city_id) AS cities, coalesce(sum(requests), 0) AS requests, coalesce(sum(ok), 0) AS published,
    coalesce(sum(limited), 0) AS rate_limited, coalesce(sum(http), 0) AS http_error, coalesce(sum(transport), 0) AS transport_error,
    coalesce(sum(invalid), 0) AS invalid_json, count(*) FILTER (WHERE ok = 0) AS silent_cities
FROM region_codes LEFT JOIN c ON c.country = country_code GROUP BY 1, 2
