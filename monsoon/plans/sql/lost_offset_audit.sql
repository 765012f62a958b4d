-- Runs of consecutive offsets per topic partition, and what is missing before each.
WITH r AS (
    SELECT topic, "partition" AS p, "offset" AS o, "timestamp" AS t, lag("offset") OVER w AS before, lag("timestamp") OVER w AS before_t
    FROM weather_messages WHERE topic IN ('southeast_asia', 'east_asia') WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
), s AS (
    SELECT *, sum(CASE WHEN before = o - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY topic, p ORDER BY o) AS run FROM r
)
SELECT topic, p AS "partition", min(o) AS first_offset, max(o) AS last_offset, coalesce(min(o) - arg_min_null(before, o) - 1, 0) AS lost_before,
    arg_min_null(before_t, o) AS lost_after, arg_min_null(t, o) AS resumed_at
FROM s GROUP BY topic, p, run
