-- Per subscribed topic: records, records with no parsed field, first-reason counts, valid.
WITH t(topic) AS (VALUES ('southeast_asia'), ('east_asia')),
c AS (
    SELECT topic, count(*) AS records,
        count(*) FILTER (WHERE city_name IS NULL AND country IS NULL AND time IS NULL
                          AND temperature IS NULL AND humidity IS NULL AND wind_speed IS NULL) AS no_fields,
        count(*) FILTER (WHERE reason = 'null_city_name') AS null_city_name,
        count(*) FILTER (WHERE reason = 'null_country') AS null_country,
        count(*) FILTER (WHERE reason = 'null_time') AS null_time,
        count(*) FILTER (WHERE reason = 'city_name_too_long') AS city_name_too_long,
        count(*) FILTER (WHERE reason = 'country_too_long') AS country_too_long,
        count(*) FILTER (WHERE reason IS NULL) AS valid
    FROM decoded GROUP BY topic
)
SELECT t.topic, coalesce(records, 0) AS records, coalesce(no_fields, 0) AS no_fields,
    coalesce(null_city_name, 0) AS null_city_name, coalesce(null_country, 0) AS null_country,
    coalesce(null_time, 0) AS null_time, coalesce(city_name_too_long, 0) AS city_name_too_long,
    coalesce(country_too_long, 0) AS country_too_long, coalesce(valid, 0) AS valid
FROM t LEFT JOIN c USING (topic)
