-- Valid southeast_asia records in the table's types (4-byte measures).
SELECT city_name, country, time, temperature::FLOAT AS temperature, humidity::FLOAT AS humidity, wind_speed::FLOAT AS wind_speed
FROM decoded WHERE reason IS NULL AND topic = 'southeast_asia'
