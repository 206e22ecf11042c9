-- Bronze rows whose payload is a JSON object with the top-level key 'value'.
SELECT event_id, occurred_at, payload, ingested_at FROM raw_events
WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
  AND list_contains(json_keys(CASE WHEN json_valid(payload) THEN payload END), 'value')
