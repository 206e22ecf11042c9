-- New processed pairs per pipeline and UTC day of first processing, with the running total.
WITH firsts AS (
  SELECT pipeline_name, event_id, min(processed_at) AS t FROM processed_event_ids GROUP BY 1, 2
), per_day AS (
  SELECT pipeline_name, CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS new_ids FROM firsts GROUP BY 1, 2
)
SELECT pipeline_name, day, new_ids,
       CAST(sum(new_ids) OVER (PARTITION BY pipeline_name ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_ids
FROM per_day
