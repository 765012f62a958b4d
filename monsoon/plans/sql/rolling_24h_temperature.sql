-- Trailing 24-hour count and mean temperature per city.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
)
SELECT topic, city_name, country, time,
    count(*) OVER w AS window_observations,
    avg(CASE WHEN NOT isnan(temperature) THEN temperature END) OVER w AS rolling_avg_temperature
FROM dedup
WINDOW w AS (PARTITION BY topic, city_name, country ORDER BY epoch_us(time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
