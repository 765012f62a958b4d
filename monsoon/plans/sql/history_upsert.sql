-- The history merged with the flagship's rows by natural key.
WITH msg AS (
    SELECT topic AS region, city_name, country, time, publish_time, "partition", "offset",
        CASE WHEN topic = 'southeast_asia' THEN temperature::FLOAT::DOUBLE ELSE temperature END AS temperature,
        CASE WHEN topic = 'southeast_asia' THEN humidity::FLOAT::DOUBLE ELSE humidity::DOUBLE END AS humidity,
        CASE WHEN topic = 'southeast_asia' THEN wind_speed::FLOAT::DOUBLE ELSE wind_speed END AS wind_speed
    FROM decoded WHERE reason IS NULL
), m AS (
    SELECT region, city_name, country, time,
        arg_max_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_max_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_max_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM msg GROUP BY 1, 2, 3, 4
), h AS (
    SELECT region, city_name, country, time, min(id) AS id,
        arg_min_null(temperature, id) AS temperature, arg_min_null(humidity, id) AS humidity,
        arg_min_null(wind_speed, id) AS wind_speed
    FROM weather_history GROUP BY 1, 2, 3, 4
), j AS (
    SELECT coalesce(h.region, m.region) AS region, coalesce(h.city_name, m.city_name) AS city_name,
        coalesce(h.country, m.country) AS country, coalesce(h.time, m.time) AS time, h.id,
        CASE WHEN m.region IS NOT NULL THEN m.temperature ELSE h.temperature END AS temperature,
        CASE WHEN m.region IS NOT NULL THEN m.humidity ELSE h.humidity END AS humidity,
        CASE WHEN m.region IS NOT NULL THEN m.wind_speed ELSE h.wind_speed END AS wind_speed
    FROM h FULL JOIN m ON h.region = m.region AND h.city_name = m.city_name AND h.country = m.country AND h.time = m.time
)
SELECT coalesce(id, (SELECT max(id) FROM weather_history)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY time, region, city_name, country)) AS id,
    region, city_name, country, time, temperature, humidity, wind_speed
FROM j
