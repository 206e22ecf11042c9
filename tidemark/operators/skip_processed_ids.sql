-- Feed rows whose exact (pipeline, ID) pair was never processed, with the pipeline's skipped count.
WITH flagged AS (
  SELECT f.pipeline_name, f.page_no, f.pos, f.event_id,
         EXISTS (SELECT 1 FROM processed_event_ids p
                 WHERE p.pipeline_name = f.pipeline_name AND p.event_id = f.event_id) AS hit
  FROM feed_events f
), skipped AS (SELECT pipeline_name, count(*) FILTER (WHERE hit) AS skipped_in_pipeline FROM flagged GROUP BY 1)
SELECT pipeline_name, page_no, pos, event_id, skipped_in_pipeline
FROM flagged JOIN skipped USING (pipeline_name) WHERE NOT hit
