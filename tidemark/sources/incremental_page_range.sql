-- Page range of each pipeline from its saved cursor, read through the first terminal page.
WITH pages AS (
  SELECT p.*, (next_cursor = '' OR next_cursor = cursor) AS terminal,
         (SELECT count(*) FROM feed_events f WHERE f.pipeline_name = p.pipeline_name AND f.page_no = p.page_no) AS n_rows
  FROM feed_pages p
), cur AS (
  SELECT n.pipeline_name, coalesce((SELECT arg_max(c.cursor, c.run_seq) FROM pipeline_checkpoints c
                                    WHERE c.pipeline_name = n.pipeline_name), '') AS current_cursor
  FROM (SELECT DISTINCT pipeline_name FROM feed_pages) n
), start AS (
  SELECT cur.pipeline_name, current_cursor,
         CASE WHEN current_cursor = '' THEN 0
              ELSE (SELECT min(page_no) FROM pages p WHERE p.pipeline_name = cur.pipeline_name
                    AND p.cursor = cur.current_cursor) END AS start_page_no
  FROM cur
), stop AS (
  SELECT s.*, coalesce((SELECT min(page_no) FROM pages p WHERE p.pipeline_name = s.pipeline_name AND p.terminal
                        AND p.page_no >= s.start_page_no),
                       (SELECT max(page_no) FROM pages p WHERE p.pipeline_name = s.pipeline_name)) AS end_page_no
  FROM start s
)
SELECT s.pipeline_name, CASE WHEN s.start_page_no IS NOT NULL THEN s.start_page_no END AS start_page_no,
       CASE WHEN s.start_page_no IS NOT NULL THEN s.end_page_no END AS end_page_no,
       CASE WHEN s.start_page_no IS NOT NULL THEN s.end_page_no - s.start_page_no + 1 ELSE 0 END AS pages_read,
       CASE WHEN s.start_page_no IS NULL THEN s.current_cursor
            WHEN p.terminal AND p.n_rows > 0 THEN p.cursor ELSE p.next_cursor END AS final_cursor
FROM stop s LEFT JOIN pages p ON p.pipeline_name = s.pipeline_name AND p.page_no = s.end_page_no
