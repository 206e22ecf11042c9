-- Without a quarantine: per pipeline, the first read page whose suite fails, over rows not processed
-- and not seen on an earlier read page, and the error text of that page.
WITH ranges AS ({incremental_page_range}),
ranged AS (
  SELECT f.*, coalesce(f.event_id, '') AS k FROM feed_events f JOIN ranges r USING (pipeline_name)
  WHERE f.page_no BETWEEN r.start_page_no AND r.end_page_no
), strict_rows AS (
  SELECT pipeline_name, page_no, pos, event_id, occurred_at, payload FROM (
    SELECT *, min(page_no) OVER (PARTITION BY pipeline_name, k) AS first_page FROM ranged) x
  WHERE page_no = first_page
    AND NOT EXISTS (SELECT 1 FROM processed_event_ids p WHERE p.pipeline_name = x.pipeline_name AND p.event_id = x.k)
), suite AS ({quality_suite@strict_rows}),
bad AS (SELECT pipeline_name, min(page_no) AS failed_page_no FROM suite WHERE NOT passed GROUP BY 1),
msg AS (
  SELECT s.pipeline_name, string_agg(s.rule || ': ' || s.message, '; ' ORDER BY s.ordinal) AS error_message
  FROM suite s JOIN bad b ON b.pipeline_name = s.pipeline_name AND s.page_no = b.failed_page_no
  WHERE NOT s.passed GROUP BY 1
)
SELECT r.pipeline_name, b.failed_page_no IS NULL AS passed, b.failed_page_no, m.error_message
FROM ranges r LEFT JOIN bad b USING (pipeline_name) LEFT JOIN msg m USING (pipeline_name)
