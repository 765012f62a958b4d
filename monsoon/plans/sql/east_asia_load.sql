-- Valid east_asia records in the table's types (8-byte measures).
SELECT city_name, country, time, temperature, humidity::DOUBLE AS humidity, wind_speed
FROM decoded WHERE reason IS NULL AND topic = 'east_asia'
