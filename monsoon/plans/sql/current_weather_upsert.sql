-- One row per city: the latest of the stored history and the flagship's rows.
WITH c AS (
    SELECT region AS target, city_name, country, time, temperature, humidity, wind_speed, 'history' AS source,
        0 AS is_msg, NULL::TIMESTAMPTZ AS publish_time, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset", id
    FROM weather_history
    UNION ALL
    SELECT topic, city_name, country, time, CASE WHEN topic = 'southeast_asia' THEN temperature::FLOAT::DOUBLE ELSE temperature END AS temperature,
        CASE WHEN topic = 'southeast_asia' THEN humidity::FLOAT::DOUBLE ELSE humidity::DOUBLE END AS humidity,
        CASE WHEN topic = 'southeast_asia' THEN wind_speed::FLOAT::DOUBLE ELSE wind_speed END AS wind_speed, 'message', 1, publish_time, "partition", "offset", NULL
    FROM decoded WHERE reason IS NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target, city_name, country
        ORDER BY time DESC, is_msg DESC, publish_time DESC NULLS LAST, "partition" DESC NULLS LAST,
                 "offset" DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM c
)
SELECT target, city_name, country, time, temperature, humidity, wind_speed, source FROM ranked WHERE rn = 1
