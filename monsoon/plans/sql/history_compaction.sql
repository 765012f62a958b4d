-- The first stored copy (smallest id) of each observation.
SELECT h.* FROM weather_history h
JOIN (SELECT min(id) AS id FROM weather_history GROUP BY region, city_name, country, time) k USING (id)
