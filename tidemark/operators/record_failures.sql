-- Every failing rule of each feed row in rule order, and the first one.
WITH c AS ({record_checks}),
f AS (
  SELECT pipeline_name, page_no, pos,
         list_filter([
           CASE WHEN schema_msg IS NOT NULL THEN {'rule': 'schema', 'message': schema_msg} END,
           CASE WHEN missing THEN {'rule': 'required_fields', 'message': 'missing required payload fields for: ' || k} END,
           CASE WHEN stale THEN {'rule': 'freshness', 'message': 'stale events beyond 30 days: ' || k} END
         ], lambda x: x IS NOT NULL) AS failures
  FROM c
)
SELECT pipeline_name, page_no, pos, failures, failures[1].rule AS first_rule, failures[1].message AS first_message FROM f
