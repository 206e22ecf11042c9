-- Ingestion without a quarantine: failing pipelines land nothing and keep their cursor; in passing
-- pipelines the first copy of each unprocessed ID on the read pages is accepted, the rest are duplicates.
WITH ranges AS ({incremental_page_range}),
gate AS ({strict_gate}),
cur AS (
  SELECT n.pipeline_name, coalesce((SELECT arg_max(c.cursor, c.run_seq) FROM pipeline_checkpoints c
                                    WHERE c.pipeline_name = n.pipeline_name), '') AS current_cursor
  FROM (SELECT DISTINCT pipeline_name FROM feed_pages) n
),
rows AS (
  SELECT f.*, coalesce(f.event_id, '') AS k FROM feed_events f
  JOIN ranges r USING (pipeline_name) JOIN gate g USING (pipeline_name)
  WHERE g.passed AND f.page_no BETWEEN r.start_page_no AND r.end_page_no
), labelled AS (
  SELECT *, CASE WHEN EXISTS (SELECT 1 FROM processed_event_ids p WHERE p.pipeline_name = x.pipeline_name AND p.event_id = x.k)
                 THEN 'duplicate'
                 WHEN row_number() OVER (PARTITION BY pipeline_name, k ORDER BY page_no, pos) = 1 THEN 'accepted'
                 ELSE 'duplicate' END AS outcome
  FROM rows x
), winners AS (
  SELECT event_id, arg_min(pipeline_name, (pipeline_name, page_no, pos)) AS pipeline_name
  FROM labelled WHERE outcome = 'accepted' GROUP BY event_id
), ins AS (
  SELECT pipeline_name, count(*) AS n FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM raw_events b WHERE b.event_id = w.event_id) GROUP BY 1
), counts AS (
  SELECT pipeline_name, count(*) FILTER (WHERE outcome = 'accepted') AS a, count(*) FILTER (WHERE outcome = 'duplicate') AS d
  FROM labelled GROUP BY 1
)
SELECT r.pipeline_name, CASE WHEN g.passed THEN 'succeeded' ELSE 'failed' END AS status,
       CASE WHEN NOT g.passed THEN g.error_message END AS error_message,
       CASE WHEN g.passed THEN r.pages_read ELSE 0 END AS pages_read,
       coalesce(c.a, 0) AS records_ingested, coalesce(c.d, 0) AS duplicates_skipped, 0 AS records_quarantined,
       coalesce(i.n, 0) AS records_inserted,
       CASE WHEN g.passed THEN r.final_cursor ELSE cur.current_cursor END AS final_cursor
FROM ranges r JOIN gate g USING (pipeline_name) JOIN cur USING (pipeline_name)
LEFT JOIN counts c USING (pipeline_name) LEFT JOIN ins i USING (pipeline_name)
