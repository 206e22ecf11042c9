-- Rows and distinct IDs per pipeline, routing outcome and failed rule.
SELECT pipeline_name, outcome, coalesce(failed_rule, '') AS failed_rule, count(*) AS n,
       count(DISTINCT coalesce(event_id, '')) AS n_ids
FROM ({route_records})
GROUP BY 1, 2, 3
