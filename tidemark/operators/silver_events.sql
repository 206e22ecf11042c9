-- Typed silver rows: a 'value' key, no quarantined ID, value as DECIMAL(28,9).
-- With a repeated key the last 'value' counts: its position among all keys picks it from all values.
WITH kept AS (
  SELECT b.*, json_keys(payload) AS ks, json_extract(payload, '$.*') AS vs
  FROM ({payload_key_filter}) b
  WHERE NOT EXISTS (SELECT 1 FROM quarantine_events q WHERE q.event_id = b.event_id)
), picked AS (
  SELECT *, vs[len(ks) - list_position(list_reverse(ks), 'value') + 1] AS v FROM kept
)
SELECT event_id, occurred_at,
       CAST(CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$'
                 WHEN json_type(v) = 'NULL' THEN NULL
                 ELSE CAST(v AS VARCHAR) END AS DECIMAL(28, 9)) AS event_value,
       ingested_at
FROM picked
