-- Valid records with local wall-clock time from the document's UTC offset.
SELECT topic, "partition", "offset", time, offset_seconds,
    time + to_seconds(offset_seconds) AS local_time, CAST(time + to_seconds(offset_seconds) AS DATE) AS local_date
FROM decoded WHERE reason IS NULL
