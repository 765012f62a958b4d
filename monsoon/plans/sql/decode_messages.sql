-- Every subscribed record, decoded, with its reject reason.
SELECT topic, "partition", "offset", publish_time, city_name, country, time, temperature, humidity, wind_speed, reason
FROM decoded
