-- Bronze rows per ingest time, named by the single succeeded run that finished then.
WITH per_time AS (SELECT ingested_at, count(*) AS n FROM raw_events GROUP BY 1),
runs AS (SELECT DISTINCT run_id, pipeline_name, finished_at FROM ingest_runs WHERE status = 'succeeded'),
matched AS (
  SELECT finished_at, count(*) AS m, min(pipeline_name) AS p, min(run_id) AS r FROM runs GROUP BY 1
)
SELECT ingested_at, n, CASE WHEN m = 1 THEN p END AS pipeline_name, CASE WHEN m = 1 THEN r END AS run_id
FROM per_time LEFT JOIN matched ON matched.finished_at = per_time.ingested_at
