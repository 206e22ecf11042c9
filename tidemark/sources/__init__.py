"""Sources and sinks: Parquet table folders, stored feed pages and JSON-lines quarantine files."""
