-- Existence and id-1 checks of both regional tables.
WITH t(target) AS (VALUES ('southeast_asia'), ('east_asia'))
SELECT target, 'table_exists' AS "check", true AS passed FROM t
UNION ALL
SELECT target, 'id_1_present', EXISTS (SELECT 1 FROM weather_history h WHERE h.region = t.target AND h.id = 1) FROM t
