-- Bronze IDs on more than one row, with row and distinct payload counts.
SELECT event_id, count(*) AS n, count(DISTINCT payload) AS n_payloads
FROM raw_events GROUP BY 1 HAVING count(*) > 1
