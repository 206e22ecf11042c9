-- Long-form quarantine report: total, per rule, per pipeline and the five most recent runs.
WITH q AS (SELECT * FROM quarantine_events),
recent AS ({recent_run_ids})
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS key, count(*) AS n, 1 AS rank FROM q
UNION ALL
SELECT 'rule', failed_rule, count(*), row_number() OVER (ORDER BY count(*) DESC, failed_rule) FROM q GROUP BY failed_rule
UNION ALL
SELECT 'pipeline', pipeline_name, count(*), row_number() OVER (ORDER BY count(*) DESC, pipeline_name)
FROM q GROUP BY pipeline_name
UNION ALL
SELECT 'recent_run', recent.run_id, (SELECT count(*) FROM q WHERE q.run_id = recent.run_id), recent.rank FROM recent
