-- Successful fetches against delivered valid observations, per city and UTC day.
WITH f AS (
    SELECT city_id, CAST(requested_at AS DATE) AS date, count(*) AS n FROM (
        SELECT DISTINCT request_id, city_id, requested_at FROM fetch_responses
        WHERE status_code IS NOT NULL AND status_code < 400 AND body IS NOT NULL AND json_valid(body)
          AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b')
    ) GROUP BY 1, 2
), d AS (
    SELECT city_id, CAST(publish_time AS DATE) AS date, count(*) AS n
    FROM decoded WHERE reason IS NULL AND city_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(f.city_id, d.city_id) AS city_id, coalesce(f.date, d.date) AS date,
    coalesce(f.n, 0) AS ok_fetches, coalesce(d.n, 0) AS delivered, coalesce(f.n, 0) - coalesce(d.n, 0) AS gap
FROM f FULL JOIN d ON f.city_id = d.city_id AND f.date = d.date
