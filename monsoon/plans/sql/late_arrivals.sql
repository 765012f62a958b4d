-- Valid records published more than an hour after observation.
WITH v AS (
    SELECT topic, "partition", "offset", time, publish_time,
        CAST(trunc((epoch_us(publish_time) - epoch_us(time)) / 1000000.0) AS BIGINT) AS lag_seconds
    FROM decoded WHERE reason IS NULL
)
SELECT * FROM v WHERE lag_seconds > 3600
