-- Bronze rows whose ID no pipeline ever quarantined.
SELECT event_id, occurred_at, payload, ingested_at FROM raw_events b
WHERE NOT EXISTS (SELECT 1 FROM quarantine_events q WHERE q.event_id = b.event_id)
