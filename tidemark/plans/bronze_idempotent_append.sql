-- Accepted IDs new to bronze, one row each from the least (pipeline, page, pos) copy, stamped with the run time.
WITH routed AS ({route_records}),
checks AS ({record_checks}),
acc AS (
  SELECT r.event_id, r.pipeline_name, r.page_no, r.pos, c.ts, c.payload
  FROM routed r JOIN checks c USING (pipeline_name, page_no, pos) WHERE r.outcome = 'accepted'
), best AS (
  SELECT event_id, arg_min((ts, payload), (pipeline_name, page_no, pos)) AS w FROM acc GROUP BY event_id
)
SELECT event_id, w[1] AS occurred_at, w[2] AS payload, TIMESTAMP '2026-07-15 12:00:00' AS ingested_at
FROM best b WHERE NOT EXISTS (SELECT 1 FROM raw_events r WHERE r.event_id = b.event_id)
