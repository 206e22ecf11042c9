-- Quarantined share of routed records per succeeded run, failing at a share of 1.
WITH runs AS (SELECT DISTINCT * FROM ingest_runs WHERE status = 'succeeded'),
r AS (
  SELECT pipeline_name, run_id,
         CASE WHEN records_quarantined + records_ingested <> 0
              THEN records_quarantined::DOUBLE / (records_quarantined + records_ingested) END AS ratio
  FROM runs
)
SELECT pipeline_name, run_id, ratio, coalesce(ratio < 1.0, true) AS passed FROM r
