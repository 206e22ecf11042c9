-- Current cursor per pipeline after saving each read pipeline's final cursor one run_seq above its highest.
WITH r AS ({incremental_page_range}),
seqs AS (SELECT pipeline_name, max(run_seq) AS s FROM pipeline_checkpoints GROUP BY 1),
log AS (
  SELECT pipeline_name, cursor, run_seq FROM pipeline_checkpoints
  UNION ALL
  SELECT r.pipeline_name, r.final_cursor, coalesce(seqs.s, 0) + 1 FROM r LEFT JOIN seqs USING (pipeline_name)
  WHERE r.pages_read > 0
), names AS (SELECT pipeline_name FROM pipeline_checkpoints UNION SELECT pipeline_name FROM feed_pages)
SELECT n.pipeline_name, coalesce(arg_max(l.cursor, l.run_seq), '') AS cursor, coalesce(max(l.run_seq), 0) AS run_seq
FROM names n LEFT JOIN log l USING (pipeline_name) GROUP BY n.pipeline_name
