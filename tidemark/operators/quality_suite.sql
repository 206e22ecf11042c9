-- Per page: a schema row per record in pos order, then required_fields, uniqueness and freshness over the page.
WITH c AS ({record_checks}),
rec AS (
  SELECT pipeline_name, page_no, row_number() OVER (PARTITION BY pipeline_name, page_no ORDER BY pos) AS ordinal,
         'schema' AS rule, schema_msg IS NULL AS passed, coalesce(schema_msg, 'record schema is valid') AS message
  FROM c
), n AS (SELECT pipeline_name, page_no, count(*) AS n FROM c GROUP BY 1, 2),
miss AS (
  SELECT pipeline_name, page_no, count(*) AS m,
         string_agg(k, ', ' ORDER BY pos) FILTER (WHERE rn <= 100) AS ids
  FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_name, page_no ORDER BY pos) AS rn FROM c WHERE missing)
  GROUP BY 1, 2
), stale AS (
  SELECT pipeline_name, page_no, count(*) AS m,
         string_agg(k, ', ' ORDER BY pos) FILTER (WHERE rn <= 100) AS ids
  FROM (SELECT *, row_number() OVER (PARTITION BY pipeline_name, page_no ORDER BY pos) AS rn FROM c WHERE stale)
  GROUP BY 1, 2
), dup AS (
  SELECT pipeline_name, page_no, count(*) AS m, string_agg(k, ', ' ORDER BY k) FILTER (WHERE rn <= 100) AS ids
  FROM (SELECT pipeline_name, page_no, k, row_number() OVER (PARTITION BY pipeline_name, page_no ORDER BY k) AS rn
        FROM c GROUP BY pipeline_name, page_no, k HAVING count(*) > 1)
  GROUP BY 1, 2
)
SELECT * FROM rec
UNION ALL
SELECT n.pipeline_name, n.page_no, n.n + 1, 'required_fields', miss.m IS NULL,
       CASE WHEN miss.m IS NULL THEN 'required payload fields present' ELSE 'missing required payload fields for: ' || miss.ids END
FROM n LEFT JOIN miss USING (pipeline_name, page_no)
UNION ALL
SELECT n.pipeline_name, n.page_no, n.n + 2, 'uniqueness', dup.m IS NULL,
       CASE WHEN dup.m IS NULL THEN 'event_id values are unique' ELSE 'duplicate event_id values: ' || dup.ids END
FROM n LEFT JOIN dup USING (pipeline_name, page_no)
UNION ALL
SELECT n.pipeline_name, n.page_no, n.n + 3, 'freshness', stale.m IS NULL,
       CASE WHEN stale.m IS NULL THEN 'events are within freshness window' ELSE 'stale events beyond 30 days: ' || stale.ids END
FROM n LEFT JOIN stale USING (pipeline_name, page_no)
