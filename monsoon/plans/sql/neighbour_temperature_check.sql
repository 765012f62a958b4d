-- Daily mean temperature of each city beside that of its five nearest reporting cities.
WITH obs AS (
    SELECT DISTINCT d.city_id, d.time, d.temperature, c.coord.lat AS lat, c.coord.lon AS lon
    FROM decoded d JOIN city_catalog c ON c.city_id = d.city_id
    WHERE d.reason IS NULL AND NOT isnan(d.temperature) AND c.coord.lat IS NOT NULL AND c.coord.lon IS NOT NULL
), cities AS (
    SELECT DISTINCT city_id, radians(lat) AS lat, radians(lon) AS lon FROM obs
), pairs AS (
    SELECT a.city_id, b.city_id AS neighbour_id, row_number() OVER (
        PARTITION BY a.city_id
        ORDER BY sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2, b.city_id) AS n
    FROM cities a JOIN cities b ON a.city_id <> b.city_id
), daily AS (
    SELECT city_id, time::DATE AS date, avg(temperature) AS temperature FROM obs GROUP BY 1, 2
)
SELECT d.city_id, d.date, d.temperature, count(*)::INTEGER AS neighbours, avg(o.temperature) AS neighbour_temperature
FROM daily d JOIN pairs p ON p.city_id = d.city_id AND p.n <= 5 JOIN daily o ON o.city_id = p.neighbour_id AND o.date = d.date
GROUP BY 1, 2, 3
