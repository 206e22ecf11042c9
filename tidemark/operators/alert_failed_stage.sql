-- Task-failure alerts: failed runs, failed table tests and failed contract checks.
SELECT DISTINCT 'task_failure' AS event_type, 'ingest' AS stage, pipeline_name, run_id, error_message AS message
FROM ingest_runs WHERE status = 'failed'
UNION ALL
SELECT 'task_failure', 'refresh', NULL, NULL,
       test || ' failed on ' || table_name || '.' || column_name || ': ' || failures || ' row(s)'
FROM ({layer_test_report}) WHERE NOT passed
UNION ALL
SELECT 'task_failure', 'contracts', NULL, NULL, dataset || ' ' || check_name || ' failed'
FROM ({pinned_contract_checks}) WHERE NOT passed
