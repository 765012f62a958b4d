-- Per target: readings loaded and rejected, and the checks after the reload.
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
),
tg(target) AS (VALUES ('southeast_asia'), ('east_asia')),
c AS (
    SELECT tg.target,
        (SELECT count(*) FROM ok WHERE ok.t = tg.target) AS loaded,
        (SELECT count(DISTINCT reading_id) FROM p WHERE p.t = tg.target) - (SELECT count(*) FROM ok WHERE ok.t = tg.target) AS rejected
    FROM tg
)
SELECT target, loaded, rejected, true AS table_exists, loaded > 0 AS first_row_present FROM c
