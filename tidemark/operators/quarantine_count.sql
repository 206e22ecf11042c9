-- All quarantine rows.
SELECT count(*) AS n FROM quarantine_events
