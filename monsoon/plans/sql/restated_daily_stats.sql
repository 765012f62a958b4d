-- Stored daily summaries that the feed touches, with old and new figures.
WITH m AS (
    SELECT topic AS region, city_name, country, time,
        arg_max_null(CASE WHEN topic = 'southeast_asia' THEN temperature::FLOAT::DOUBLE ELSE temperature END, (publish_time, "partition", "offset")) AS t,
        arg_max_null(humidity::DOUBLE, (publish_time, "partition", "offset")) AS humidity
    FROM decoded WHERE reason IS NULL GROUP BY 1, 2, 3, 4
), h AS (
    SELECT region, city_name, country, time, arg_min_null(temperature, id) AS t, arg_min_null(humidity, id) AS humidity
    FROM weather_history GROUP BY 1, 2, 3, 4
), merged AS (
    SELECT * FROM m UNION ALL SELECT * FROM h ANTI JOIN m USING (region, city_name, country, time)
), old AS (
    SELECT region, country, time::DATE AS date, count(*) AS n, avg(t) FILTER (WHERE NOT isnan(t)) AS t FROM h GROUP BY 1, 2, 3
)
SELECT o.region, o.country, o.date, o.n AS old_observations, o.t AS old_avg_temperature, count(*) AS observations,
    count(DISTINCT m.city_name) AS cities, avg(m.t) FILTER (WHERE NOT isnan(m.t)) AS avg_temperature,
    min(m.t) FILTER (WHERE NOT isnan(m.t)) AS min_temperature, max(m.t) FILTER (WHERE NOT isnan(m.t)) AS max_temperature, avg(m.humidity) AS avg_humidity
FROM old o JOIN merged m ON m.region = o.region AND m.country = o.country AND m.time::DATE = o.date
SEMI JOIN (SELECT DISTINCT topic, country, time::DATE AS date FROM decoded WHERE reason IS NULL) f
    ON f.topic = o.region AND f.country = o.country AND f.date = o.date
GROUP BY 1, 2, 3, 4, 5
