"""Declared schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

FEED = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("occurred_at", T.StringType()),
    T.StructField("payload", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("cursor", T.StringType()),
    T.StructField("next_cursor", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BRONZE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("failed_rule", T.StringType()),
    T.StructField("failure_message", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
    T.StructField("occurred_at_raw", T.StringType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("pos", T.LongType()),
])

CHECKPOINTS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("cursor", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("run_seq", T.LongType()),
])

PROCESSED_IDS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

RUNS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("run_seq", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("pages_read", T.LongType()),
    T.StructField("records_ingested", T.LongType()),
    T.StructField("duplicates_skipped", T.LongType()),
    T.StructField("records_quarantined", T.LongType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("final_cursor", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

FIXES = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("occurred_at", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("fixed_by", T.StringType()),
    T.StructField("fixed_at", T.TimestampType()),
])

QUARANTINE_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CONTRACT_PINS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("pin", T.StringType()),
    T.StructField("owner_team", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Released quarantine keys: a quarantine row stays for audit, and silver
# subtracts the keys released here from the quarantine when hiding IDs.
RELEASES = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
])

# Per-pipeline reset marks: processed IDs recorded by runs before run_seq
# no longer count for that pipeline.
PROCESSED_RESETS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_seq", T.LongType()),
    T.StructField("reset_at", T.TimestampType()),
])

RUN_SUMMARY = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("pages_read", T.LongType()),
    T.StructField("records_ingested", T.LongType()),
    T.StructField("duplicates_skipped", T.LongType()),
    T.StructField("records_quarantined", T.LongType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("final_cursor", T.StringType()),
])

GOLD = T.StructType([
    T.StructField("event_date", T.TimestampType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("total_value", T.DecimalType(38, 9)),
    T.StructField("avg_value", T.DecimalType(32, 13)),
])

ALERT = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("message", T.StringType()),
])

TEST_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

FAILURE = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Signed per-day contributions to gold: rows, non-null values, their sum and
# rows whose value is not a number; gold is their sum per day.
GOLD_PARTS = T.StructType([
    T.StructField("event_date", T.TimestampType()),
    T.StructField("d_rows", T.LongType()),
    T.StructField("d_values", T.LongType()),
    T.StructField("d_sum", T.DecimalType(38, 9)),
    T.StructField("d_bad", T.LongType()),
])

# What streaming ingestion accepted, per run; ``is_new`` marks IDs that the run landed in bronze.
STREAM_ACCEPTED = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("is_new", T.BooleanType()),
])

# Bronze rows that a repair took out, with how many copies each had.
REMOVED_COPIES = T.StructType([*BRONZE.fields, T.StructField("copies", T.LongType())])

# Lines of quarantine files that hold no record.
DAMAGED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Tables of the engine's warehouse and their schemas.
TABLES = {
    "feed_events": FEED,
    "feed_pages": PAGES,
    "raw_events": BRONZE,
    "quarantine_events": QUARANTINE,
    "pipeline_checkpoints": CHECKPOINTS,
    "processed_event_ids": PROCESSED_IDS,
    "ingest_runs": RUNS,
    "quarantine_fixes": FIXES,
    "quarantine_log": QUARANTINE_LOG,
    "contract_pins": CONTRACT_PINS,
    "quarantine_releases": RELEASES,
    "processed_id_resets": PROCESSED_RESETS,
    "gold_daily_event_metrics": GOLD,
    "gold_day_parts": GOLD_PARTS,
    "stream_accepted_ids": STREAM_ACCEPTED,
    "raw_event_copies": REMOVED_COPIES,
    "quarantine_damaged_lines": DAMAGED_LINES,
    "processed_id_archive": PROCESSED_IDS,
}
