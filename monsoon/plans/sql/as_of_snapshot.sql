-- Each city's latest valid observation at or before 2026-03-15 00:00:00.
WITH v AS (SELECT * FROM decoded WHERE reason IS NULL AND time <= TIMESTAMP '2026-03-15 00:00:00'),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, city_name, country
                                 ORDER BY time DESC, publish_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM v
)
SELECT topic, city_name, country, time, temperature, humidity, wind_speed FROM ranked WHERE rn = 1
