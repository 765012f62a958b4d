-- Five hottest cities per topic, country and day, ties included.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
),
daily AS (
    SELECT topic, country, CAST(time AS DATE) AS date, city_name, max(temperature) AS max_temperature
    FROM dedup WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2, 3, 4
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY topic, country, date ORDER BY max_temperature DESC) AS INTEGER) AS rank FROM daily
)
SELECT topic, country, date, city_name, max_temperature, rank FROM ranked WHERE rank <= 5
