-- Cities with at least one percent of all valid records.
WITH c AS (SELECT topic, city_name, country, count(*) AS records FROM decoded WHERE reason IS NULL GROUP BY 1, 2, 3)
SELECT * FROM c WHERE records >= 0.01 * (SELECT sum(records) FROM c)
