-- Reporting sessions per city separated by gaps over three hours.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
),
marked AS (
    SELECT topic, city_name, country, time,
        CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > INTERVAL 3 HOUR THEN 1 ELSE 0 END AS starts
    FROM dedup WINDOW w AS (PARTITION BY topic, city_name, country ORDER BY time)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY topic, city_name, country ORDER BY time) AS session FROM marked
)
SELECT topic, city_name, country, min(time) AS session_start, max(time) AS session_end, count(*) AS observations
FROM numbered GROUP BY topic, city_name, country, session
