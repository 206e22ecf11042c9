-- This routing's rejects as quarantine rows of run 'quarantine-append', skipping keys already stored.
WITH routed AS ({route_records}),
checks AS ({record_checks})
SELECT coalesce(r.event_id, '') AS event_id, c.ts AS occurred_at, coalesce(c.payload, 'null') AS payload,
       r.failed_rule, r.failure_message, r.pipeline_name, 'quarantine-append' AS run_id,
       TIMESTAMP '2026-07-15 12:00:00' AS quarantined_at, c.occurred_at AS occurred_at_raw, r.page_no, r.pos
FROM routed r JOIN checks c USING (pipeline_name, page_no, pos)
WHERE r.outcome = 'quarantined'
  AND NOT EXISTS (SELECT 1 FROM quarantine_events q WHERE q.pipeline_name = r.pipeline_name
                  AND q.event_id = coalesce(r.event_id, '') AND q.run_id = 'quarantine-append')
