-- Per pipeline: IDs on more than one row, each once, in code-point order, up to 100.
WITH per_id AS (
  SELECT pipeline_name, coalesce(event_id, '') AS k, count(*) AS n FROM feed_events GROUP BY 1, 2
), rep AS (
  SELECT pipeline_name, k, row_number() OVER (PARTITION BY pipeline_name ORDER BY k) AS rn
  FROM per_id WHERE n > 1
), agg AS (
  SELECT pipeline_name, count(*) AS n_repeated,
         string_agg(k, ', ' ORDER BY k) FILTER (WHERE rn <= 100) AS ids
  FROM rep GROUP BY 1
), pipes AS (SELECT DISTINCT pipeline_name FROM feed_events)
SELECT pipes.pipeline_name, 'uniqueness' AS rule, coalesce(n_repeated, 0) = 0 AS passed,
       CASE WHEN coalesce(n_repeated, 0) = 0 THEN 'event_id values are unique'
            ELSE 'duplicate event_id values: ' || ids END AS message,
       coalesce(n_repeated, 0) AS n_repeated
FROM pipes LEFT JOIN agg USING (pipeline_name)
