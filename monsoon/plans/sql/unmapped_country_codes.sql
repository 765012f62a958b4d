-- Raw codes of subscribed records that are not configured codes.
SELECT topic, raw_code, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS valid_records
FROM decoded
WHERE raw_code IS NOT NULL AND raw_code NOT IN (SELECT country_code FROM region_codes)
GROUP BY 1, 2
