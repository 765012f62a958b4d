-- Temperature change since each city's previous observation.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
)
SELECT topic, city_name, country, time, temperature,
    lag(time) OVER w AS previous_time, lag(temperature) OVER w AS previous_temperature,
    temperature - lag(temperature) OVER w AS change
FROM dedup
WINDOW w AS (PARTITION BY topic, city_name, country ORDER BY time)
