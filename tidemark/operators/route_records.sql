-- Routing of every feed row by its occurrence number within the pipeline,
-- stated directly with one window per (pipeline, ID).
WITH checked AS ({record_checks}),
first_fail AS (
  SELECT *,
    CASE WHEN schema_msg IS NOT NULL THEN 'schema' WHEN missing THEN 'required_fields'
         WHEN stale THEN 'freshness' END AS first_rule,
    CASE WHEN schema_msg IS NOT NULL THEN schema_msg
         WHEN missing THEN 'missing required payload fields for: ' || k
         WHEN stale THEN 'stale events beyond 30 days: ' || k END AS first_message
  FROM checked
), numbered AS (
  SELECT f.*,
    row_number() OVER (PARTITION BY pipeline_name, k ORDER BY page_no, pos) AS occ,
    first_value(page_no) OVER (PARTITION BY pipeline_name, k ORDER BY page_no, pos) AS first_page,
    first_value(first_rule IS NULL) OVER (PARTITION BY pipeline_name, k ORDER BY page_no, pos) AS first_ok,
    EXISTS (SELECT 1 FROM processed_event_ids p WHERE p.pipeline_name = f.pipeline_name AND p.event_id = f.k) AS seen
  FROM first_fail f
), routed AS (
  SELECT *,
    CASE WHEN seen THEN 'duplicate'
         WHEN occ = 1 AND first_rule IS NULL THEN 'accepted'
         WHEN occ = 1 THEN 'quarantined'
         WHEN occ = 2 AND page_no = first_page AND first_ok THEN 'quarantined'
         ELSE 'duplicate' END AS outcome
  FROM numbered
)
SELECT pipeline_name, page_no, pos, event_id, outcome,
  CASE WHEN outcome = 'quarantined' THEN CASE WHEN occ = 1 THEN first_rule ELSE 'uniqueness' END END AS failed_rule,
  CASE WHEN outcome = 'quarantined' THEN CASE WHEN occ = 1 THEN first_message
       ELSE 'duplicate event_id in page: ' || k END END AS failure_message
FROM routed
