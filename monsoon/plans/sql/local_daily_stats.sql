-- Daily min and max temperature per city by the city's local calendar day.
WITH f AS (
    SELECT topic, city_name, country, time,
        arg_min_null(temperature, (publish_time, "partition", "offset")) AS temperature,
        arg_min_null(offset_seconds, (publish_time, "partition", "offset")) AS offset_seconds
    FROM decoded WHERE reason IS NULL GROUP BY 1, 2, 3, 4
), l AS (SELECT *, CAST(time + to_seconds(offset_seconds) AS DATE) AS local_date FROM f)
SELECT topic, city_name, country, local_date, count(*) AS observations,
    min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
    max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature
FROM l WHERE local_date IS NOT NULL GROUP BY 1, 2, 3, 4
