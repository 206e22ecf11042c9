-- Disagreements between processed IDs and stored events.
SELECT 'lost' AS problem, pipeline_name, event_id, min(processed_at) AS since
FROM processed_event_ids p
WHERE NOT EXISTS (SELECT 1 FROM raw_events b WHERE b.event_id = p.event_id)
  AND NOT EXISTS (SELECT 1 FROM quarantine_events q WHERE q.event_id = p.event_id AND q.pipeline_name = p.pipeline_name)
GROUP BY ALL
UNION ALL
SELECT 'retried', pipeline_name, event_id, min(quarantined_at)
FROM quarantine_events q
WHERE NOT EXISTS (SELECT 1 FROM processed_event_ids p WHERE p.event_id = q.event_id AND p.pipeline_name = q.pipeline_name)
GROUP BY ALL
UNION ALL
SELECT 'unclaimed', NULL, event_id, min(ingested_at)
FROM raw_events b
WHERE NOT EXISTS (SELECT 1 FROM processed_event_ids p WHERE p.event_id = b.event_id)
GROUP BY ALL
