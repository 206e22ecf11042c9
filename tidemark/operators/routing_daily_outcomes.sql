-- Routed rows per pipeline, UTC event day and outcome.
WITH times AS (SELECT pipeline_name, page_no, pos, ts FROM ({record_checks}))
SELECT pipeline_name, CAST(ts AS DATE) AS event_day, outcome, count(*) AS n,
       count(*) FILTER (WHERE failed_rule = 'freshness') AS n_stale
FROM ({route_records}) JOIN times USING (pipeline_name, page_no, pos)
GROUP BY 1, 2, 3
