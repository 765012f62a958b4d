-- Observations more than three standard deviations from their city's mean.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
),
t AS (SELECT topic, city_name, country, time, temperature FROM dedup WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
s AS (
    SELECT topic, city_name, country, avg(temperature) AS city_mean, stddev_pop(temperature) AS city_std
    FROM t GROUP BY 1, 2, 3 HAVING count(*) >= 10 AND stddev_pop(temperature) > 0
)
SELECT t.topic, t.city_name, t.country, t.time, t.temperature, s.city_mean, s.city_std,
    (t.temperature - s.city_mean) / s.city_std AS z
FROM t JOIN s USING (topic, city_name, country)
WHERE abs((t.temperature - s.city_mean) / s.city_std) > 3
