-- Per pipeline health from distinct runs and the newest checkpoint.
WITH runs AS (SELECT DISTINCT * FROM ingest_runs),
agg AS (
  SELECT pipeline_name, count(*) AS runs,
         count(*) FILTER (WHERE status = 'failed') AS failed_runs,
         count(*) FILTER (WHERE status = 'succeeded' AND records_ingested = 0) AS empty_runs,
         coalesce(sum(records_ingested) FILTER (WHERE status = 'succeeded'), 0) AS records_ingested,
         coalesce(sum(records_quarantined) FILTER (WHERE status = 'succeeded'), 0) AS records_quarantined,
         max(finished_at) FILTER (WHERE status = 'succeeded') AS last_success_at
  FROM runs GROUP BY 1
), cur AS (SELECT pipeline_name, arg_max(cursor, run_seq) AS cursor FROM pipeline_checkpoints GROUP BY 1)
SELECT agg.pipeline_name, runs, failed_runs, empty_runs, CAST(records_ingested AS BIGINT) AS records_ingested,
       CAST(records_quarantined AS BIGINT) AS records_quarantined,
       CASE WHEN records_quarantined + records_ingested <> 0
            THEN records_quarantined::DOUBLE / (records_quarantined + records_ingested) END AS quarantine_share,
       last_success_at, coalesce(cur.cursor, '') AS current_cursor
FROM agg LEFT JOIN cur USING (pipeline_name)
