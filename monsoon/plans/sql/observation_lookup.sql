-- The stored observation with id 1.
SELECT * FROM weather_history WHERE id = 1
