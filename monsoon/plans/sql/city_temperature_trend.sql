-- Least-squares temperature trend per city with at least 48 observations.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
),
xy AS (
    SELECT topic, city_name, country, (epoch_us(time) - epoch_us(TIMESTAMP '2026-01-01 00:00:00')) / 86400000000.0 AS x,
        temperature AS y
    FROM dedup WHERE temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT topic, city_name, country, count(*) AS observations, regr_slope(y, x) AS slope_per_day,
    regr_intercept(y, x) AS intercept,
    CASE WHEN var_pop(y) > 0 THEN power(covar_pop(x, y), 2) / (var_pop(x) * var_pop(y)) END AS r2
FROM xy GROUP BY 1, 2, 3
HAVING count(*) >= 48 AND var_pop(x) > 0
