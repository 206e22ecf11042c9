-- Old processed pairs plus the pairs this routing accepts or quarantines; is_new marks the added ones.
WITH routed AS ({route_records}),
handled AS (
  SELECT DISTINCT pipeline_name, coalesce(event_id, '') AS event_id FROM routed WHERE outcome IN ('accepted', 'quarantined')
), old AS (SELECT DISTINCT pipeline_name, event_id FROM processed_event_ids)
SELECT pipeline_name, event_id, false AS is_new FROM old
UNION ALL
SELECT pipeline_name, event_id, true FROM handled h
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.pipeline_name = h.pipeline_name AND o.event_id = h.event_id)
