-- Per assigned catalogue city: hours of the feed's span with a valid observation.
WITH v AS (SELECT city_id, date_trunc('hour', time) AS hour FROM decoded WHERE reason IS NULL),
span AS (SELECT CAST((epoch(max(hour)) - epoch(min(hour))) / 3600 AS BIGINT) + 1 AS hours FROM v),
a AS (
    SELECT c.city_id, r.topic FROM city_catalog c JOIN region_codes r ON r.country_code = c.country
    WHERE c.name IS NOT NULL
),
rep AS (SELECT city_id, count(DISTINCT hour) AS n FROM v WHERE city_id IS NOT NULL GROUP BY 1)
SELECT a.city_id, a.topic, coalesce((SELECT hours FROM span), 0) AS span_hours, coalesce(rep.n, 0) AS reported_hours,
    coalesce((SELECT hours FROM span), 0) - coalesce(rep.n, 0) AS missing_hours,
    CASE WHEN coalesce((SELECT hours FROM span), 0) > 0 THEN coalesce(rep.n, 0)::DOUBLE / (SELECT hours FROM span) END AS share
FROM a LEFT JOIN rep USING (city_id)
