-- Per subscribed topic: records, empty ones, distinct non-empty values, repeats.
SELECT topic, count(*) AS records,
    count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty,
    count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND octet_length(value) > 0) AS distinct_values,
    count(*) - count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0)
      - count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND octet_length(value) > 0) AS repeated
FROM weather_messages
WHERE topic IN ('southeast_asia', 'east_asia')
GROUP BY topic
