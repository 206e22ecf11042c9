-- Quarantine rows and distinct IDs per UTC day, pipeline and rule.
SELECT CAST(timezone('UTC', quarantined_at) AS DATE) AS day, pipeline_name, failed_rule,
       count(*) AS n, count(DISTINCT event_id) AS n_events
FROM quarantine_events GROUP BY 1, 2, 3
