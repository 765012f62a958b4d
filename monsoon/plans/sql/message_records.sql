-- The records of the two subscribed topics of the message log.
SELECT topic, "partition", "offset", "timestamp", value
FROM weather_messages
WHERE topic IN ('southeast_asia', 'east_asia')
