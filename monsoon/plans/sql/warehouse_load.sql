-- Messages and stored rows of catalogue cities, each with the city version valid at its time.
WITH links AS (WITH h AS (
    SELECT region, city_name, country, count(*) AS observations, lower(trim(regexp_replace(nfc_normalize(city_name[:100]), '\s+', ' ', 'g'))) AS k
    FROM weather_history GROUP BY 1, 2, 3
), c AS (
    SELECT city_id, country_name AS country, lower(trim(regexp_replace(nfc_normalize(name[:100]), '\s+', ' ', 'g'))) AS k
    FROM city_catalog JOIN region_codes ON country_code = city_catalog.country WHERE name IS NOT NULL
)
SELECT h.region, h.city_name, h.country, h.observations, count(c.city_id) AS candidates, CASE WHEN count(c.city_id) = 1 THEN min(c.city_id) END AS city_id
FROM h LEFT JOIN c ON c.country = h.country AND c.k = h.k GROUP BY 1, 2, 3, 4
), versions AS (WITH latest AS (
    SELECT city_id, time, arg_max({'name': city_name, 'country': country, 'shift': offset_seconds},
                                  (publish_time, topic, "partition", "offset")) AS a
    FROM decoded WHERE reason IS NULL AND city_id IS NOT NULL GROUP BY 1, 2
), changes AS (
    SELECT *, lag(a) OVER w IS DISTINCT FROM a OR lag(time) OVER w IS NULL AS changed
    FROM latest WINDOW w AS (PARTITION BY city_id ORDER BY time)
)
SELECT city_id, time AS valid_from, lead(time) OVER (PARTITION BY city_id ORDER BY time) AS valid_to,
    a.name AS city_name, a.country AS country, a.shift AS utc_offset
FROM changes WHERE changed
), m AS (
    SELECT city_id, time, arg_max({'t': CASE WHEN topic = 'southeast_asia' THEN temperature::FLOAT::DOUBLE ELSE temperature END, 'h': humidity::DOUBLE,
        'w': CASE WHEN topic = 'southeast_asia' THEN wind_speed::FLOAT::DOUBLE ELSE wind_speed END}, (publish_time, topic, "partition", "offset")) AS v, 'message' AS source
    FROM decoded WHERE reason IS NULL AND city_id IS NOT NULL GROUP BY 1, 2
), h AS (
    SELECT l.city_id, time, arg_min({'t': temperature, 'h': humidity, 'w': wind_speed}, id) AS v, 'history' AS source
    FROM weather_history w JOIN links l ON l.region = w.region AND l.city_name = w.city_name AND l.country = w.country
    WHERE l.city_id IS NOT NULL GROUP BY 1, 2
), facts AS (
    SELECT * FROM m UNION ALL SELECT * FROM h ANTI JOIN m USING (city_id, time)
), firsts AS (
    SELECT city_id, min(valid_from) AS first FROM versions GROUP BY 1
)
SELECT f.city_id, f.time, v.valid_from AS version_from, (f.time + to_seconds(v.utc_offset))::DATE AS local_date, f.v.t AS temperature, f.v.h AS humidity, f.v.w AS wind_speed, f.source
FROM facts f LEFT JOIN firsts USING (city_id)
LEFT JOIN versions v ON v.city_id = f.city_id AND v.valid_from <= greatest(f.time, first) AND (v.valid_to IS NULL OR v.valid_to > greatest(f.time, first))
