-- Observations per one-degree temperature bin, topic and country.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
)
SELECT topic, country, CAST(floor(temperature) AS INTEGER) AS bin, count(*) AS observations
FROM dedup WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2, 3
