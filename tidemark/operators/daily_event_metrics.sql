-- Gold: per UTC day of occurrence, rows, sum and mean of event_value.
SELECT date_trunc('day', timezone('UTC', occurred_at)) AS event_date, count(*) AS event_count,
       sum(event_value) AS total_value, avg(event_value) AS avg_value
FROM ({silver_events})
GROUP BY 1
