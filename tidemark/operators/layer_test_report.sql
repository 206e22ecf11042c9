-- The twelve table tests: distinct repeated values for unique keys, null rows for required columns.
WITH u AS ({test_unique}), nn AS ({test_not_null}),
keys(table_name, column_name) AS (VALUES ('bronze', 'event_id'), ('silver', 'event_id'), ('gold', 'event_date'))
SELECT k.table_name, k.column_name, 'unique' AS test,
       (SELECT count(*) FROM u WHERE u.table_name = k.table_name AND u.column_name = k.column_name) AS failures,
       (SELECT count(*) FROM u WHERE u.table_name = k.table_name AND u.column_name = k.column_name) = 0 AS passed
FROM keys k
UNION ALL
SELECT table_name, column_name, 'not_null', nulls, nulls = 0 FROM nn
