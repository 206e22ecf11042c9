-- Repeated non-null values of the unique-key columns of bronze, silver and gold.
WITH s AS ({silver_events}), g AS ({daily_event_metrics})
SELECT 'bronze' AS table_name, 'event_id' AS column_name, event_id AS value, count(*) AS n
FROM raw_events WHERE event_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'silver', 'event_id', event_id, count(*) FROM s WHERE event_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'gold', 'event_date', strftime(event_date, '%Y-%m-%dT%H:%M:%SZ'), count(*) FROM g
WHERE event_date IS NOT NULL GROUP BY 3 HAVING count(*) > 1
