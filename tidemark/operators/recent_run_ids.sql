-- The five runs whose newest quarantine row is most recent.
WITH runs AS (
  SELECT run_id, max((quarantined_at, coalesce(page_no, -9223372036854775808), coalesce(pos, -9223372036854775808))) AS r
  FROM quarantine_events GROUP BY 1
)
SELECT run_id, row_number() OVER (ORDER BY r DESC, run_id) AS rank
FROM runs ORDER BY r DESC, run_id LIMIT 5
