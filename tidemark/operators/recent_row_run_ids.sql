-- The distinct runs among the five most recent quarantine rows.
WITH top AS (
  SELECT run_id, row_number() OVER (ORDER BY quarantined_at DESC, page_no DESC NULLS LAST, pos DESC NULLS LAST,
                                    pipeline_name, event_id, run_id) AS i
  FROM quarantine_events
  QUALIFY i <= 5
)
SELECT run_id, row_number() OVER (ORDER BY min(i)) AS rank FROM top GROUP BY run_id
