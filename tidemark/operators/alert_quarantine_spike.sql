-- Runs quarantining at least 10 rows and over 3 times the mean of up to 7 preceding succeeded runs.
WITH runs AS (SELECT DISTINCT * FROM ingest_runs WHERE status = 'succeeded'),
w AS (
  SELECT pipeline_name, run_id, records_quarantined AS n,
         avg(records_quarantined) OVER (PARTITION BY pipeline_name ORDER BY run_seq
                                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean,
         count(*) OVER (PARTITION BY pipeline_name ORDER BY run_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM runs
)
SELECT 'quarantine_spike' AS event_type, pipeline_name, run_id,
       'Quarantined ' || n || ' record(s), '
         || CASE WHEN mean = 0 THEN 'inf' ELSE printf('%.1f', n / mean) END || ' times the recent mean' AS message
FROM w WHERE earlier >= 3 AND n >= 10 AND n > 3 * coalesce(mean, 0)
