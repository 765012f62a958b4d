-- One row per (topic, city_name, country, time): the first published copy.
SELECT topic, city_name, country, time,
    arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
    arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
    arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed,
    count(*) AS copies
FROM decoded
WHERE reason IS NULL
GROUP BY topic, city_name, country, time
