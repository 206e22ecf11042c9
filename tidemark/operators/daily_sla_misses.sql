-- Days up to 2026-07-15 without a successful run finished before 09:00 UTC.
WITH runs AS (
  SELECT pipeline_name, CAST(started_at AS TIMESTAMP)::DATE AS day, status = 'succeeded' AS ok,
         CAST(finished_at AS TIMESTAMP) AS finished
  FROM ingest_runs
), due AS (
  SELECT pipeline_name, unnest(generate_series(min(day)::TIMESTAMP, TIMESTAMP '2026-07-15', INTERVAL 1 DAY))::DATE AS day
  FROM runs GROUP BY 1
), judged AS (
  SELECT due.pipeline_name, due.day, bool_or(ok) AS any_ok,
         coalesce(bool_or(ok AND finished < due.day::TIMESTAMP + INTERVAL 9 HOUR), false) AS met
  FROM due LEFT JOIN runs USING (pipeline_name, day) GROUP BY 1, 2
)
SELECT pipeline_name, day,
       CASE WHEN any_ok THEN 'late' WHEN any_ok IS NOT NULL THEN 'failed' ELSE 'missing' END AS reason,
       day - (SELECT max(m.day) FROM judged m WHERE m.met AND m.pipeline_name = j.pipeline_name AND m.day < j.day) AS days_since_met
FROM judged j WHERE NOT met
