-- Every subscribed record decoded with the widened document schema: dt as a
-- 64-bit integer and humidity as a double, so decimal humidity and times
-- after 2038 are kept; other rules as in decoded_messages.sql.
WITH src AS (
    SELECT topic, "partition", "offset", "timestamp" AS publish_time,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
    FROM weather_messages
    WHERE topic IN ('southeast_asia', 'east_asia')
), doc AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS d
    FROM src
), leaves AS (
    SELECT topic, "partition", "offset", publish_time,
        CASE WHEN json_type(d, '$.name') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
             THEN json_extract_string(d, '$.name') END AS name,
        CASE WHEN json_type(d, '$.sys') = 'OBJECT'
              AND json_type(d, '$.sys.country') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN')
             THEN json_extract_string(d, '$.sys.country') END AS code,
        CASE WHEN json_type(d, '$.dt') IN ('UBIGINT', 'BIGINT')
              AND TRY_CAST(json_extract_string(d, '$.dt') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
             THEN CAST(json_extract_string(d, '$.dt') AS BIGINT) END AS dt,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(d, '$.main.temp') AS DOUBLE)
             WHEN json_type(d, '$.main') = 'OBJECT' AND json_extract_string(d, '$.main.temp') IN ('NaN', '+NaN', '-NaN')
             THEN 'NaN'::DOUBLE END AS temp,
        CASE WHEN json_type(d, '$.main') = 'OBJECT' AND json_type(d, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(d, '$.main.humidity') AS DOUBLE)
             WHEN json_type(d, '$.main') = 'OBJECT' AND json_extract_string(d, '$.main.humidity') IN ('NaN', '+NaN', '-NaN')
             THEN 'NaN'::DOUBLE END AS humidity,
        CASE WHEN json_type(d, '$.wind') = 'OBJECT' AND json_type(d, '$.wind.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(d, '$.wind.speed') AS DOUBLE)
             WHEN json_type(d, '$.wind') = 'OBJECT' AND json_extract_string(d, '$.wind.speed') IN ('NaN', '+NaN', '-NaN')
             THEN 'NaN'::DOUBLE END AS wind_speed,
        CASE WHEN json_type(d, '$.id') IN ('UBIGINT', 'BIGINT')
              AND TRY_CAST(json_extract_string(d, '$.id') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
             THEN CAST(json_extract_string(d, '$.id') AS BIGINT) END AS city_id,
        CASE WHEN json_type(d, '$.timezone') IN ('UBIGINT', 'BIGINT')
              AND TRY_CAST(json_extract_string(d, '$.timezone') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(d, '$.timezone') AS INTEGER) END AS offset_seconds
    FROM doc
), flat AS (
    SELECT l.topic, l."partition", l."offset", l.publish_time,
        l.name AS city_name,
        coalesce(r.country_name, l.code) AS country,
        CASE WHEN l.dt IS NOT NULL THEN make_timestamp(l.dt * 1000000) END AS time,
        CASE WHEN isnan(l.temp - 273.15) THEN l.temp - 273.15
             ELSE round(CAST(CAST(l.temp - 273.15 AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE END AS temperature,
        l.humidity,
        l.wind_speed,
        l.code AS raw_code,
        l.city_id,
        l.offset_seconds
    FROM leaves l LEFT JOIN region_codes r ON r.country_code = l.code
)
SELECT topic, "partition", "offset", publish_time, city_name, country, time, temperature, humidity, wind_speed,
    CASE WHEN city_name IS NULL THEN 'null_city_name'
         WHEN country IS NULL THEN 'null_country'
         WHEN time IS NULL THEN 'null_time'
         WHEN length(city_name) > 100 THEN 'city_name_too_long'
         WHEN length(country) > 100 THEN 'country_too_long' END AS reason
FROM flat
