-- Valid records whose raw code is not mapped to their topic.
SELECT d.topic, d."partition", d."offset", d.city_name, d.raw_code, r.topic AS code_topic
FROM decoded d LEFT JOIN region_codes r ON r.country_code = d.raw_code
WHERE d.reason IS NULL AND (r.topic IS NULL OR r.topic <> d.topic)
