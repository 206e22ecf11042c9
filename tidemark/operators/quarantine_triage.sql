-- The most-quarantined pipeline's rejects, newest first.
WITH top AS (
  SELECT pipeline_name FROM quarantine_events GROUP BY 1 ORDER BY count(*) DESC, pipeline_name LIMIT 1
)
SELECT row_number() OVER (ORDER BY quarantined_at DESC, page_no DESC NULLS LAST, pos DESC NULLS LAST,
                                   event_id, run_id, payload) AS rank,
       event_id, failed_rule, failure_message, run_id, quarantined_at, payload
FROM quarantine_events WHERE pipeline_name = (SELECT pipeline_name FROM top)
