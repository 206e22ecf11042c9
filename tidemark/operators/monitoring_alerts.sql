-- Every run and checkpoint alert in one table.
SELECT * FROM ({alert_zero_records})
UNION ALL SELECT * FROM ({alert_quarantine})
UNION ALL SELECT * FROM ({alert_consecutive_empty_runs})
UNION ALL SELECT * FROM ({alert_quarantine_spike})
UNION ALL SELECT * FROM ({alert_stale_checkpoint})
