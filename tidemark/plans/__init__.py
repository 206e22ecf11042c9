"""Multi-step plans: ingestion runs, refreshes, replay and the daily chain."""
