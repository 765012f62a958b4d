-- Each city's temperature on every whole hour between its first and last
-- observation, linearly interpolated between neighbouring observations.
WITH dedup AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature
    FROM decoded WHERE reason IS NULL
    GROUP BY topic, city_name, country, time
), obs AS (
    SELECT topic, city_name, country, epoch_us(time) AS t0, temperature AS v0,
        lead(epoch_us(time)) OVER w AS t1, lead(temperature) OVER w AS v1
    FROM dedup WHERE temperature IS NOT NULL AND NOT isnan(temperature)
    WINDOW w AS (PARTITION BY topic, city_name, country ORDER BY time)
), hours AS (
    SELECT *, unnest(generate_series(
        CAST(ceil(t0 / 3600000000.0) AS BIGINT) * 3600000000,
        CASE WHEN t1 IS NOT NULL THEN CAST(floor((t1 - 1) / 3600000000.0) AS BIGINT) * 3600000000
             WHEN t0 % 3600000000 = 0 THEN t0 ELSE -1 END,
        3600000000)) AS h
    FROM obs
)
SELECT topic, city_name, country, make_timestamp(h) AS hour,
    CASE WHEN h = t0 THEN v0 ELSE v0 + (v1 - v0) * (h - t0) / (t1 - t0) END AS temperature,
    h <> t0 AS interpolated
FROM hours
