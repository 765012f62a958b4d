-- Runs of at least three consecutive days with a maximum of 35 C or more.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(humidity, (publish_time, "partition", "offset")) AS humidity,
        arg_min_null(wind_speed, (publish_time, "partition", "offset")) AS wind_speed
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
),
daily AS (
    SELECT topic, city_name, country, CAST(time AS DATE) AS date, max(temperature) AS tmax
    FROM dedup WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2, 3, 4
), hot AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY topic, city_name, country ORDER BY date) AS INTEGER) AS grp
    FROM daily WHERE tmax >= 35.0
)
SELECT topic, city_name, country, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
    max(tmax) AS peak_temperature
FROM hot GROUP BY topic, city_name, country, grp HAVING count(*) >= 3
