-- Daily summary per topic and country over deduplicated observations.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
)
SELECT topic, country, CAST(time AS DATE) AS date, count(DISTINCT city_name) AS cities, count(*) AS observations,
    avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature,
    min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
    max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature
FROM dedup GROUP BY 1, 2, 3
