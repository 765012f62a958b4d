-- Valid records arriving after a newer observation of the same city.
WITH v AS (
    SELECT topic, "partition", "offset", city_name, country, time,
        max(time) OVER (PARTITION BY topic, city_name, country ORDER BY publish_time, "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_time
    FROM decoded WHERE reason IS NULL
)
SELECT * FROM v WHERE time < prior_max_time
