-- Quarantine rows per failed rule, ranked by count then rule.
SELECT failed_rule, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, failed_rule) AS rank
FROM quarantine_events GROUP BY 1
