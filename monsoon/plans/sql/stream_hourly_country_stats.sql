-- Hourly valid-record count and mean temperature per topic and country.
SELECT topic, country, date_trunc('hour', time) AS hour, count(*) AS records,
    avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature
FROM decoded WHERE reason IS NULL GROUP BY 1, 2, 3
