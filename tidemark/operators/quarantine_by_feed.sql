-- Quarantine rows per pipeline, ranked by count then pipeline.
SELECT pipeline_name, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, pipeline_name) AS rank
FROM quarantine_events GROUP BY 1
