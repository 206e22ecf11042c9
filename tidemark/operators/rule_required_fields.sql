-- Per pipeline: rows missing the 'value' key, listed by arrival up to 100 IDs.
WITH c AS ({record_checks}),
listed AS (
  SELECT pipeline_name, k, page_no, pos,
         row_number() OVER (PARTITION BY pipeline_name ORDER BY page_no, pos) AS rn
  FROM c WHERE missing
), ids AS (
  SELECT pipeline_name, string_agg(k, ', ' ORDER BY page_no, pos) AS ids FROM listed WHERE rn <= 100 GROUP BY 1
), counts AS (
  SELECT pipeline_name, count(*) FILTER (WHERE missing) AS n_missing FROM c GROUP BY 1
)
SELECT counts.pipeline_name, 'required_fields' AS rule, n_missing = 0 AS passed,
       CASE WHEN n_missing = 0 THEN 'required payload fields present'
            ELSE 'missing required payload fields for: ' || ids END AS message,
       n_missing
FROM counts LEFT JOIN ids USING (pipeline_name)
