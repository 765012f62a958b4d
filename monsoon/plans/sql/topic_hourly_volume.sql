-- Records, valid and rejected per topic and UTC publish hour.
SELECT topic, date_trunc('hour', publish_time) AS hour, count(*) AS records,
    count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM decoded GROUP BY 1, 2
