-- Rows stored in the two target tables: valid records, measures as stored
-- (4-byte floats for southeast_asia) and read back as doubles.
SELECT topic AS target, city_name, country, time,
    CASE WHEN topic = 'southeast_asia' THEN temperature::FLOAT::DOUBLE ELSE temperature END AS temperature,
    CASE WHEN topic = 'southeast_asia' THEN humidity::FLOAT::DOUBLE ELSE humidity::DOUBLE END AS humidity,
    CASE WHEN topic = 'southeast_asia' THEN wind_speed::FLOAT::DOUBLE ELSE wind_speed END AS wind_speed
FROM decoded
WHERE reason IS NULL
