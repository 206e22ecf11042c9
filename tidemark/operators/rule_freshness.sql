-- Per pipeline: valid event times older than 30 days, listed by arrival up to 100 IDs.
WITH c AS ({record_checks}),
listed AS (
  SELECT pipeline_name, k, page_no, pos,
         row_number() OVER (PARTITION BY pipeline_name ORDER BY page_no, pos) AS rn
  FROM c WHERE stale
), ids AS (
  SELECT pipeline_name, string_agg(k, ', ' ORDER BY page_no, pos) AS ids FROM listed WHERE rn <= 100 GROUP BY 1
), counts AS (
  SELECT pipeline_name, count(*) FILTER (WHERE stale) AS n_stale FROM c GROUP BY 1
)
SELECT counts.pipeline_name, 'freshness' AS rule, n_stale = 0 AS passed,
       CASE WHEN n_stale = 0 THEN 'events are within freshness window'
            ELSE 'stale events beyond 30 days: ' || ids END AS message,
       n_stale
FROM counts LEFT JOIN ids USING (pipeline_name)
