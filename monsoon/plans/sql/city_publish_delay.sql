-- Time from the end of each successful fetch to its first stored copy, per city.
WITH ok AS (
    SELECT DISTINCT request_id, city_id, requested_at, elapsed_ms FROM fetch_responses
    WHERE status_code < 400 AND body IS NOT NULL AND json_valid(body) AND NOT regexp_matches(body, '[:\[,]\s*[-+]?(NaN|Infinity)\b')
), arrived AS (
    SELECT request_id, min(published_at) AS arrival FROM publish_receipts GROUP BY 1
), d AS (
    SELECT city_id, arrival, (epoch_us(arrival) - epoch_us(requested_at)) / 1000.0::DOUBLE - elapsed_ms AS delay FROM ok LEFT JOIN arrived USING (request_id)
)
SELECT city_id, count(*) AS answered, count(arrival) AS published, avg(delay) AS avg_delay_ms, median(delay) AS median_delay_ms, max(delay) AS max_delay_ms
FROM d GROUP BY 1
