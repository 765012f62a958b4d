-- Hand-entered readings the target tables would refuse, with the first reason.
WITH r AS (SELECT DISTINCT reading_id, target, city_name, country, time_text FROM manual_readings),
p AS (
    SELECT *, lower(trim(target)) AS t,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
             THEN try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM r
)
SELECT reading_id,
    CASE WHEN t IS NULL OR t NOT IN ('southeast_asia', 'east_asia') THEN 'unknown_target'
         WHEN city_name IS NULL THEN 'null_city_name'
         WHEN country IS NULL THEN 'null_country'
         WHEN length(city_name) > 100 THEN 'city_name_too_long'
         WHEN length(country) > 100 THEN 'country_too_long'
         WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM p
WHERE t IS NULL OR t NOT IN ('southeast_asia', 'east_asia') OR city_name IS NULL OR country IS NULL
   OR length(city_name) > 100 OR length(country) > 100 OR ts IS NULL
