-- Succeeded runs that ingested nothing.
SELECT DISTINCT 'zero_record_ingestion' AS event_type, pipeline_name, run_id,
       'Ingestion completed with zero new records' AS message
FROM ingest_runs WHERE status = 'succeeded' AND records_ingested = 0
