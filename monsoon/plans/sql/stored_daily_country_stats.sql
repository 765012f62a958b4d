-- Daily summary per region and country of the compacted history.
WITH h AS (
    SELECT * FROM weather_history
    WHERE id IN (SELECT min(id) FROM weather_history GROUP BY region, city_name, country, time)
)
SELECT region, country, CAST(time AS DATE) AS date, count(DISTINCT city_name) AS cities, count(*) AS observations,
    avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS avg_temperature,
    min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
    max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
    avg(humidity) AS avg_humidity
FROM h GROUP BY 1, 2, 3
