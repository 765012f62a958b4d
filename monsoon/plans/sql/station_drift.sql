-- Distance between catalogue coordinates and the reporting station, per city.
WITH d AS (
    SELECT v.city_id,
        2 * 6371.0088 * asin(least(1.0, sqrt(
            power(sin((radians(v.doc_lat) - radians(c.coord.lat)) / 2), 2)
            + cos(radians(c.coord.lat)) * cos(radians(v.doc_lat))
              * power(sin((radians(v.doc_lon) - radians(c.coord.lon)) / 2), 2)))) AS km
    FROM decoded v JOIN city_catalog c ON c.city_id = v.city_id
    WHERE v.reason IS NULL AND v.city_id IS NOT NULL AND v.doc_lat IS NOT NULL AND v.doc_lon IS NOT NULL
      AND c.coord.lat IS NOT NULL AND c.coord.lon IS NOT NULL
)
SELECT city_id, count(*) AS records, avg(km) AS mean_km, max(km) AS max_km, count(*) FILTER (WHERE km > 25.0) AS far_records
FROM d GROUP BY city_id
