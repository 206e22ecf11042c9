-- Zero-record runs closing a streak of three succeeded zero-record runs.
WITH runs AS (SELECT DISTINCT * FROM ingest_runs WHERE status = 'succeeded'),
w AS (
  SELECT pipeline_name, run_id, records_ingested,
         count(*) FILTER (WHERE records_ingested = 0)
           OVER (PARTITION BY pipeline_name ORDER BY run_seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS zeros
  FROM runs
)
SELECT 'consecutive_empty_runs' AS event_type, pipeline_name, run_id, '3 consecutive runs with zero records' AS message
FROM w WHERE records_ingested = 0 AND zeros = 3
