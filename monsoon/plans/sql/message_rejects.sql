-- Records the target tables refuse, with reason and raw text.
SELECT d.topic, d."partition", d."offset", d.publish_time, d.reason,
       CASE WHEN m.value IS NOT NULL THEN decode(m.value) END AS raw
FROM decoded d
JOIN weather_messages m ON m.topic = d.topic AND m."partition" = d."partition" AND m."offset" = d."offset"
WHERE d.reason IS NOT NULL
