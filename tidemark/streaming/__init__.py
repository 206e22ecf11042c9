"""Structured Streaming jobs: restartable ingestion, ID dedup, running quarantine counts and live gold."""
