-- Rows the two target tables receive from the extracted messages, with the
-- request that produced each; measures as stored, read back as doubles.
SELECT "offset" AS request_id, topic AS target, city_name, country, time,
    CASE WHEN topic = 'southeast_asia' THEN temperature::FLOAT::DOUBLE ELSE temperature END AS temperature,
    CASE WHEN topic = 'southeast_asia' THEN humidity::FLOAT::DOUBLE ELSE humidity::DOUBLE END AS humidity,
    CASE WHEN topic = 'southeast_asia' THEN wind_speed::FLOAT::DOUBLE ELSE wind_speed END AS wind_speed
FROM decoded
WHERE reason IS NULL
