-- The 20 event IDs with the most feed rows, per pipeline that has them.
WITH counts AS (
  SELECT pipeline_name, coalesce(event_id, '') AS event_id, count(*) AS n FROM feed_events GROUP BY 1, 2
), ids AS (
  SELECT event_id, sum(n) AS id_rows, row_number() OVER (ORDER BY sum(n) DESC, event_id) AS id_rank
  FROM counts GROUP BY event_id
)
SELECT id_rank, event_id, pipeline_name, n, id_rows,
       n / (SELECT count(*) FROM feed_events f WHERE f.pipeline_name = counts.pipeline_name) AS pipeline_share
FROM counts JOIN ids USING (event_id) WHERE id_rank <= 20
