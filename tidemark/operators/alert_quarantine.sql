-- Runs that quarantined at least one record.
SELECT DISTINCT 'ingestion_quarantine' AS event_type, pipeline_name, run_id,
       'Ingestion quarantined ' || records_quarantined || ' record(s) after validation failures' AS message
FROM ingest_runs WHERE records_quarantined > 0
