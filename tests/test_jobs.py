"""Each job over one small folder of tables, with the rows it must return written out by hand.

All events and runs are made up for the test.
"""

import json
from datetime import date, datetime

import pytest

from tidemark import jobs, schemas
from tests.helpers import value

RUN_1, RUN_2 = datetime(2026, 7, 13, 8), datetime(2026, 7, 14, 9)
DAY = {d: datetime(2026, 7, d) for d in range(1, 16)}
ONE = value(1)


def rejected(event_id, rule, pipeline, run_id, at):
    return event_id, None, "{}", rule, "m", pipeline, run_id, at, "x", 0, 0


def finished(pipeline, run_id, seq, start, end, status, ingested, quarantined, error=None):
    return pipeline, run_id, seq, start, end, status, 1, ingested, 0, quarantined, ingested, "", error


TABLES = {
    "feed_pages": [
        ("a", 0, "", "c1", DAY[4]), ("a", 1, "c1", "c2", DAY[4]), ("a", 2, "c2", "", DAY[4]), ("b", 0, "", "", datetime(2026, 7, 5, 2))],
    "feed_events": [
        ("a", 0, 0, "e1", "2026-07-01T10:00:00Z", ONE),
        ("a", 0, 1, "e1", "2026-07-01T10:00:00Z", ONE),
        ("a", 0, 2, "old", "2026-05-01T00:00:00Z", ONE),
        ("a", 1, 0, "e1", "2026-07-02T23:30:00-01:00", ONE),
        ("a", 1, 1, None, "soon", "[]"),
        ("b", 0, 0, "done", "2026-07-05T00:00:00Z", ONE),
        ("b", 0, 1, "e1", "2026-07-05T01:00:00Z", ONE)],
    "pipeline_checkpoints": [("a", "", DAY[1], 1), ("a", "c1", datetime(2026, 7, 13, 12), 2)],
    "processed_event_ids": [
        ("a", "done", DAY[2]), ("b", "done", DAY[1]), ("b", "done", DAY[9]), ("b", "lost", datetime(2026, 7, 1, 23)), ("b", "later", DAY[3])],
    "raw_events": [
        ("done", DAY[5], ONE, RUN_1), ("later", DAY[6], None, RUN_1),
        ("twice", datetime(2026, 7, 4, 12, 0, 0, 500000), ONE, RUN_1), ("twice", datetime(2026, 7, 4, 12, 0, 0, 500000), '{"other": 1}', DAY[14])],
    "quarantine_events": [
        rejected("q1", "schema", "a", "run-1", DAY[1]), rejected("q2", "freshness", "a", "run-1", DAY[2]),
        rejected("q1", "schema", "a", "run-2", datetime(2026, 7, 2, 6)), rejected("twice", "schema", "b", "run-3", DAY[3])],
    "ingest_runs": [
        finished("a", "run-1", 1, datetime(2026, 7, 13, 6), RUN_1, "succeeded", 5, 2),
        finished("a", "run-2", 2, datetime(2026, 7, 14, 6), RUN_2, "succeeded", 0, 0),
        finished("b", "run-3", 1, datetime(2026, 7, 14, 6), datetime(2026, 7, 14, 7), "failed", 0, 0, "no reply")],
    "contract_pins": [("orders", "orders@9.9", "sales", DAY[1])],
}

ALERTS = [
    ("ingestion_quarantine", "a", "run-1", "Ingestion quarantined 2 record(s) after validation failures"),
    ("stale_checkpoint", "a", None, "No checkpoint update for 48 hours"),
    ("zero_record_ingestion", "a", "run-2", "Ingestion completed with zero new records")]

EXPECTED = {
    "rule_schema": ("page_no pos passed message", [
        *((page, pos, True, "record schema is valid") for page, pos in ((0, 0), (0, 0), (0, 1), (0, 1), (0, 2), (1, 0))),
        (1, 1, False, "event_id must be non-empty")]),
    "rule_freshness": ("pipeline_name passed message n_stale", [
        ("a", False, "stale events beyond 30 days: old", 1), ("b", True, "events are within freshness window", 0)]),
    "routing_daily_outcomes": ("pipeline_name event_day outcome n n_stale", [
        ("a", date(2026, 7, 1), "accepted", 1, 0), ("a", date(2026, 7, 1), "quarantined", 1, 0), ("a", date(2026, 5, 1), "quarantined", 1, 1),
        ("a", date(2026, 7, 3), "duplicate", 1, 0), ("a", None, "quarantined", 1, 0),
        ("b", date(2026, 7, 5), "duplicate", 1, 0), ("b", date(2026, 7, 5), "accepted", 1, 0)]),
    "hot_id_report": ("id_rank event_id pipeline_name n id_rows pipeline_share", [
        (1, "e1", "a", 3, 4, 0.6), (1, "e1", "b", 1, 4, 0.5), (2, "", "a", 1, 1, 0.2), (3, "done", "b", 1, 1, 0.5), (4, "old", "a", 1, 1, 0.2)]),
    "skip_processed_ids": ("pipeline_name page_no pos event_id skipped_in_pipeline", [
        ("a", 0, 0, "e1", 0), ("a", 0, 1, "e1", 0), ("a", 0, 2, "old", 0), ("a", 1, 0, "e1", 0), ("a", 1, 1, None, 0), ("b", 0, 1, "e1", 1)]),
    "paged_feed_scan": ("pipeline_name page_no pos cursor next_cursor event_id", [
        ("a", 0, 0, "", "c1", "e1"), ("a", 0, 1, "", "c1", "e1"), ("a", 0, 2, "", "c1", "old"), ("a", 1, 0, "c1", "c2", "e1"),
        ("a", 1, 1, "c1", "c2", None), ("a", 2, None, "c2", "", None), ("b", 0, 0, "", "", "done"), ("b", 0, 1, "", "", "e1")]),
    "incremental_page_range": ("pipeline_name start_page_no end_page_no pages_read final_cursor", [("a", 1, 2, 2, ""), ("b", 0, 0, 1, "")]),
    "feed_lateness_quantiles": ("pipeline_name n_rows p50_seconds p99_seconds max_seconds", [
        ("a", 4, 223200.0, 5529600.0, 5529600.0), ("b", 2, 3600.0, 7200.0, 7200.0)]),
    "bronze_ordered_scan": ("seq event_id occurred_at_iso payload ingested_at_iso", [
        (1, "twice", "2026-07-04T12:00:00.500000Z", '{"other": 1}', "2026-07-14T00:00:00Z"),
        (2, "twice", "2026-07-04T12:00:00.500000Z", ONE, "2026-07-13T08:00:00Z"),
        (3, "done", "2026-07-05T00:00:00Z", ONE, "2026-07-13T08:00:00Z"), (4, "later", "2026-07-06T00:00:00Z", None, "2026-07-13T08:00:00Z")]),
    "payload_key_filter": ("event_id", [("done",), ("twice",)]),
    "exclude_quarantined": ("event_id", [("done",), ("later",)]),
    "duplicate_id_audit": ("event_id n n_payloads", [("twice", 2, 2)]),
    "ingest_state_audit": ("problem pipeline_name event_id since", [
        ("lost", "b", "lost", datetime(2026, 7, 1, 23)), ("retried", "a", "q1", DAY[1]), ("retried", "a", "q2", DAY[2]),
        ("retried", "b", "twice", DAY[3]), ("unclaimed", None, "twice", RUN_1)]),
    "quarantine_count": ("n", [(4,)]),
    "quarantine_by_rule": ("failed_rule n rank", [("schema", 3, 1), ("freshness", 1, 2)]),
    "quarantine_by_feed": ("pipeline_name n rank", [("a", 3, 1), ("b", 1, 2)]),
    "quarantine_triage": ("rank event_id failed_rule run_id", [(1, "q1", "schema", "run-2"), (2, "q2", "freshness", "run-1"), (3, "q1", "schema", "run-1")]),
    "quarantine_daily_volume": ("day pipeline_name failed_rule n n_events", [
        (date(2026, 7, 1), "a", "schema", 1, 1), (date(2026, 7, 2), "a", "freshness", 1, 1), (date(2026, 7, 2), "a", "schema", 1, 1),
        (date(2026, 7, 3), "b", "schema", 1, 1)]),
    "ingestion_volume_per_run": ("ingested_at n pipeline_name run_id", [(RUN_1, 3, "a", "run-1"), (DAY[14], 1, None, None)]),
    "processed_ids_growth": ("pipeline_name day new_ids total_ids", [
        ("a", date(2026, 7, 2), 1, 1), ("b", date(2026, 7, 1), 2, 2), ("b", date(2026, 7, 3), 1, 3)]),
    "alert_quarantine": ("event_type pipeline_name run_id message", ALERTS[:1]),
    "monitoring_alerts": ("event_type pipeline_name run_id message", ALERTS),
    "daily_sla_misses": ("pipeline_name day reason days_since_met", [
        ("a", date(2026, 7, 14), "late", 1), ("a", date(2026, 7, 15), "missing", 2),
        ("b", date(2026, 7, 14), "failed", None), ("b", date(2026, 7, 15), "missing", None)]),
    "alert_failed_stage": ("stage pipeline_name run_id message", [
        ("contracts", None, None, "orders contract failed"), ("ingest", "b", "run-3", "no reply"),
        ("refresh", None, None, "unique failed on bronze.event_id: 1 row(s)"), ("refresh", None, None, "not_null failed on bronze.payload: 1 row(s)")]),
    "strict_gate": ("pipeline_name passed failed_page_no", [("a", False, 1), ("b", True, None)]),
    "bronze_idempotent_append": ("event_id occurred_at payload", [("e1", datetime(2026, 7, 1, 10), ONE)]),
    "quarantine_idempotent_append": ("pipeline_name event_id failed_rule page_no pos", [
        ("a", "", "schema", 1, 1), ("a", "e1", "uniqueness", 0, 1), ("a", "old", "freshness", 0, 2)]),
    "processed_ids_union": ("pipeline_name event_id is_new", [
        ("a", "", True), ("a", "done", False), ("a", "e1", True), ("a", "old", True),
        ("b", "done", False), ("b", "e1", True), ("b", "later", False), ("b", "lost", False)]),
    "checkpoint_upsert": ("pipeline_name cursor run_seq", [("a", "", 3), ("b", "", 1)]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([(1, 10)], "o_orderkey long, o_custkey long").write.parquet(f"{path}/orders.parquet")
    spark.createDataFrame([(10,)], "c_custkey long").write.parquet(f"{path}/customer.parquet")
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    columns, expected = EXPECTED[name]
    found = getattr(jobs, name)(spark, folder).select(*columns.split()).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_missing_values_per_layer(spark, folder):
    found = {(r.table_name, r.column_name): r.nulls for r in jobs.test_not_null(spark, folder).collect()}
    assert len(found) == 9 and {k: n for k, n in found.items() if n} == {("bronze", "payload"): 1}


def test_rejects_as_json_lines(spark, folder):
    lines = [json.loads(r.line) for r in jobs.quarantine_jsonl_sink(spark, folder).collect()]
    assert sorted((x["event_id"] or "", x["failed_rule"]) for x in lines) == [("", "schema"), ("e1", "uniqueness"), ("old", "freshness")]
