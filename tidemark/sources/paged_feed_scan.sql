-- Feed rows with their page's cursors, plus one row per page without records.
SELECT f.pipeline_name, f.page_no, f.pos, p.cursor, p.next_cursor, f.event_id, f.occurred_at, f.payload
FROM feed_events f LEFT JOIN feed_pages p USING (pipeline_name, page_no)
UNION ALL
SELECT p.pipeline_name, p.page_no, NULL, p.cursor, p.next_cursor, NULL, NULL, NULL
FROM feed_pages p
WHERE NOT EXISTS (SELECT 1 FROM feed_events f WHERE f.pipeline_name = p.pipeline_name AND f.page_no = p.page_no)
