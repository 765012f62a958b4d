-- Requests and rate-limited answers per UTC hour.
WITH r AS (SELECT DISTINCT request_id, requested_at, status_code FROM fetch_responses)
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour, count(*) AS requests,
    count(*) FILTER (WHERE status_code = 429) AS rate_limited,
    (count(*) FILTER (WHERE status_code = 429))::DOUBLE / count(*) AS share
FROM r GROUP BY 1
