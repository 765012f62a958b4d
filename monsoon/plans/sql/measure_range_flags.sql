-- Valid records with a measure outside its plausible range.
WITH f AS (
    SELECT topic, "partition", "offset",
        coalesce(isnan(temperature) OR temperature < -90 OR temperature > 60, false) AS bad_temperature,
        coalesce(humidity < 0 OR humidity > 100, false) AS bad_humidity,
        coalesce(isnan(wind_speed) OR wind_speed < 0 OR wind_speed > 120, false) AS bad_wind
    FROM decoded WHERE reason IS NULL
)
SELECT * FROM f WHERE bad_temperature OR bad_humidity OR bad_wind
