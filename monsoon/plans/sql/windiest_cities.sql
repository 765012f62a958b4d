-- Ten windiest cities over the whole feed, ties included.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
),
per_city AS (
    SELECT topic, city_name, country, max(wind_speed) AS max_wind_speed
    FROM dedup WHERE wind_speed IS NOT NULL AND NOT isnan(wind_speed) GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY max_wind_speed DESC) AS INTEGER) AS rank FROM per_city
)
SELECT * FROM ranked WHERE rank <= 10
