-- Weighted daily temperatures at every half degree, from the cities within 100 km.
WITH daily AS (
    SELECT city_id, time::DATE AS date, avg(temperature) AS t FROM (
        SELECT DISTINCT city_id, time, temperature FROM decoded WHERE reason IS NULL AND NOT isnan(temperature)) GROUP BY 1, 2
), cities AS (
    SELECT city_id, radians(coord.lat) AS lat, radians(coord.lon) AS lon FROM city_catalog
    WHERE coord.lat BETWEEN -90 AND 90 AND coord.lon BETWEEN -180 AND 180 AND city_id IN (SELECT city_id FROM daily)
), grid AS (
    SELECT y.range * 0.5 AS lat, x.range * 0.5 AS lon FROM range(-180, 181) y, range(-360, 360) x
), near AS (
    SELECT city_id, g.lat, g.lon, 2 * 6371 * asin(sqrt(sin((radians(g.lat) - c.lat) / 2) ** 2
        + cos(c.lat) * cos(radians(g.lat)) * sin((radians(g.lon) - c.lon) / 2) ** 2)) AS km
    FROM cities c JOIN grid g ON abs(radians(g.lat) - c.lat) < 0.02
)
SELECT date, lat::DOUBLE AS lat, lon::DOUBLE AS lon, count(*) AS cities, sum(t / (1 + km * km)) / sum(1 / (1 + km * km)) AS temperature
FROM near JOIN daily USING (city_id) WHERE km <= 100 GROUP BY 1, 2, 3
