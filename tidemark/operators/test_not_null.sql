-- Null counts of the nine required columns of bronze, silver and gold.
WITH s AS ({silver_events}), g AS ({daily_event_metrics})
SELECT 'bronze' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS nulls FROM raw_events
UNION ALL SELECT 'bronze', 'occurred_at', count(*) FILTER (WHERE occurred_at IS NULL) FROM raw_events
UNION ALL SELECT 'bronze', 'payload', count(*) FILTER (WHERE payload IS NULL) FROM raw_events
UNION ALL SELECT 'silver', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM s
UNION ALL SELECT 'silver', 'occurred_at', count(*) FILTER (WHERE occurred_at IS NULL) FROM s
UNION ALL SELECT 'silver', 'event_value', count(*) FILTER (WHERE event_value IS NULL) FROM s
UNION ALL SELECT 'gold', 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM g
UNION ALL SELECT 'gold', 'event_count', count(*) FILTER (WHERE event_count IS NULL) FROM g
UNION ALL SELECT 'gold', 'total_value', count(*) FILTER (WHERE total_value IS NULL) FROM g
