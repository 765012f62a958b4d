-- Cities whose last stored observation is over 24 hours older than the newest.
WITH per_city AS (
    SELECT topic AS target, city_name, country, max(time) AS last_time FROM decoded WHERE reason IS NULL GROUP BY 1, 2, 3
)
SELECT * FROM per_city WHERE last_time < (SELECT max(last_time) FROM per_city) - INTERVAL 24 HOUR
