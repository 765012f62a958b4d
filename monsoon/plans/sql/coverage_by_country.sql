-- Daily share of each configured country's assigned cities that reported.
WITH a AS (
    SELECT c.city_id, c.country AS country_code FROM city_catalog c
    JOIN region_codes r ON r.country_code = c.country WHERE c.name IS NOT NULL
), v AS (SELECT DISTINCT city_id, CAST(time AS DATE) AS date FROM decoded WHERE reason IS NULL),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM v),
dates AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span WHERE lo IS NOT NULL),
assigned AS (SELECT country_code, count(*) AS n FROM a GROUP BY 1),
reporting AS (SELECT a.country_code, v.date, count(DISTINCT v.city_id) AS n FROM v JOIN a USING (city_id) GROUP BY 1, 2)
SELECT r.country_code, d.date, coalesce(asg.n, 0) AS cities_assigned, coalesce(rep.n, 0) AS cities_reporting,
    CASE WHEN coalesce(asg.n, 0) > 0 THEN coalesce(rep.n, 0)::DOUBLE / asg.n END AS share
FROM region_codes r CROSS JOIN dates d
LEFT JOIN assigned asg ON asg.country_code = r.country_code
LEFT JOIN reporting rep ON rep.country_code = r.country_code AND rep.date = d.date
