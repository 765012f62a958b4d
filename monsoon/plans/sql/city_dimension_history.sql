-- Dated versions of each city's reported name, country and UTC offset.
WITH latest AS (
    SELECT city_id, time, arg_max({'name': city_name, 'country': country, 'shift': offset_seconds},
                                  (publish_time, topic, "partition", "offset")) AS a
    FROM decoded WHERE reason IS NULL AND city_id IS NOT NULL GROUP BY 1, 2
), changes AS (
    SELECT *, lag(a) OVER w IS DISTINCT FROM a OR lag(time) OVER w IS NULL AS changed
    FROM latest WINDOW w AS (PARTITION BY city_id ORDER BY time)
)
SELECT city_id, time AS valid_from, lead(time) OVER (PARTITION BY city_id ORDER BY time) AS valid_to,
    a.name AS city_name, a.country AS country, a.shift AS utc_offset
FROM changes WHERE changed
