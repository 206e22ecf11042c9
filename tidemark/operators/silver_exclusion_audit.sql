-- Bronze rows silver drops, with the reason and the quarantine's sorted rules and pipelines.
WITH q AS (
  SELECT event_id, list_sort(list_distinct(list(failed_rule))) AS rules,
         list_sort(list_distinct(list(pipeline_name))) AS pipes
  FROM quarantine_events GROUP BY 1
), b AS (
  SELECT r.*, coalesce(json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                       AND list_contains(json_keys(CASE WHEN json_valid(payload) THEN payload END), 'value'), false) AS has_key
  FROM raw_events r
)
SELECT b.event_id, b.ingested_at, CASE WHEN NOT has_key THEN 'no_value_key' ELSE 'quarantined' END AS reason,
       CASE WHEN has_key THEN q.rules END AS quarantine_rules, CASE WHEN has_key THEN q.pipes END AS quarantine_pipelines
FROM b LEFT JOIN q USING (event_id)
WHERE NOT has_key OR q.event_id IS NOT NULL
