-- Accepted hand-entered readings with ids following the stored history.
WITH r AS (SELECT DISTINCT * EXCLUDE (note) FROM manual_readings),
p AS (
    SELECT *, lower(trim(target)) AS t,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
             THEN try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM r
), ok AS (
    SELECT * FROM p
    WHERE t IN ('southeast_asia', 'east_asia') AND city_name IS NOT NULL AND country IS NOT NULL
      AND length(city_name) <= 100 AND length(country) <= 100 AND ts IS NOT NULL
)
SELECT t AS target, (SELECT max(id) FROM weather_history) + row_number() OVER (ORDER BY reading_id) AS id,
    reading_id, city_name, country, ts AS time,
    CASE WHEN t = 'southeast_asia' THEN temperature::FLOAT::DOUBLE ELSE temperature END AS temperature,
    CASE WHEN t = 'southeast_asia' THEN humidity::FLOAT::DOUBLE ELSE humidity END AS humidity,
    CASE WHEN t = 'southeast_asia' THEN wind_speed::FLOAT::DOUBLE ELSE wind_speed END AS wind_speed
FROM ok
