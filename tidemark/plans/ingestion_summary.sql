-- One run over every pipeline from empty run state: the page range, routed rows on it, and inserts into bronze.
WITH ranges AS ({incremental_page_range}),
ranged_feed AS (
  SELECT f.* FROM feed_events f JOIN ranges r USING (pipeline_name)
  WHERE f.page_no BETWEEN r.start_page_no AND r.end_page_no
),
routed AS ({route_records@ranged_feed}),
winners AS (
  SELECT event_id, arg_min(pipeline_name, (pipeline_name, page_no, pos)) AS pipeline_name
  FROM routed WHERE outcome = 'accepted' GROUP BY event_id
),
ins AS (
  SELECT pipeline_name, count(*) AS n FROM winners w
  WHERE NOT EXISTS (SELECT 1 FROM raw_events b WHERE b.event_id = w.event_id) GROUP BY 1
),
counts AS (
  SELECT pipeline_name, count(*) FILTER (WHERE outcome = 'accepted') AS a,
         count(*) FILTER (WHERE outcome = 'duplicate') AS d, count(*) FILTER (WHERE outcome = 'quarantined') AS q
  FROM routed GROUP BY 1
)
SELECT r.pipeline_name, r.pages_read, coalesce(c.a, 0) AS records_ingested, coalesce(c.d, 0) AS duplicates_skipped,
       coalesce(c.q, 0) AS records_quarantined, coalesce(i.n, 0) AS records_inserted, r.final_cursor
FROM ranges r LEFT JOIN counts c USING (pipeline_name) LEFT JOIN ins i USING (pipeline_name)
