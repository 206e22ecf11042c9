"""Recovery and upkeep jobs on small tables with known results."""

import json
import tempfile
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.test_replay_backfill import base_folder, qrow
from tidemark import schemas
from tidemark.operators.models import gold_restatements, silver_events
from tidemark.operators.rules import MSG_NOT_A_NUMBER, MSG_NULL_VALUE
from tidemark.operators.source_changes import outdated_event_values, payload_schema_drift
from tidemark.plans import recovery, upkeep
from tidemark.session import prepare
from tidemark.sources.warehouse import Warehouse

NOW = datetime(2026, 7, 15, 12, 0, tzinfo=timezone.utc)
T = datetime(2026, 7, 10, 10, 0)
TEXT = "2026-07-10T10:00:00Z"


@pytest.fixture
def warehouse(spark):
    prepare(spark)
    return lambda **tables: Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-wh-"), base=base_folder(spark, tables))


def test_field_types_follow_the_last_value_and_name_what_is_no_object(spark):
    prepare(spark)
    sent = ['{"a": 1, "a": "t"}', ' {"\\u0061":"x","b":{"x":1,"x":2}} ', "{}", "[1]", "null", '{"a":1} x', None, '{"a":null}']
    feed = spark.createDataFrame([(f"p{i % 2}", 0, i, "e", TEXT, p) for i, p in enumerate(sent)], schemas.FEED)
    landed = spark.createDataFrame([("e", T, p, T) for p in ('{"a":"y"}', '{"A":[1]}')], schemas.BRONZE)
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in payload_schema_drift(feed, landed).collect()}
    assert rows == {
        ("a", "string"): (2, 1, 2, "known"), ("b", "object"): (1, 0, 1, "new"), ("a", "null"): (1, 0, 1, "new"),
        ("A", "array"): (0, 1, 0, "gone"), (None, "array"): (1, 0, 1, "new"), (None, "null"): (1, 0, 1, "new"),
        (None, "invalid"): (2, 0, 2, "new"),
    }


def test_the_copy_on_the_page_fetched_last_decides_whether_a_value_is_outdated(spark):
    prepare(spark)
    value = lambda v: '{"value": %s}' % v
    feed = [("p", 0, 0, "a", TEXT, value(1)), ("p", 1, 0, "a", TEXT, value(2)), ("q", 0, 0, "a", TEXT, value(3)),
            ("p", 0, 1, "same", TEXT, value('"1.0"')), ("p", 0, 2, "null", TEXT, value(4)), ("p", 1, 1, "null", TEXT, value("true"))]
    pages = [("p", 0, "", "c1", T), ("p", 1, "c1", "", T + timedelta(hours=2)), ("q", 0, "", "", T + timedelta(hours=1))]
    stored = [("a", T, value(1), T), ("a", T, value(2), T + timedelta(days=1)), ("same", T, value(1), T), ("null", T, value("null"), T)]
    found = outdated_event_values(
        spark.createDataFrame(stored, schemas.BRONZE), spark.createDataFrame(feed, schemas.FEED), spark.createDataFrame(pages, schemas.PAGES))
    assert sorted(map(tuple, found.collect())) == [
        ("a", date(2026, 7, 10), Decimal(1), Decimal(2), "p", 3), ("null", date(2026, 7, 10), None, Decimal(4), "p", 1)]


def test_recovery_publishes_gold_and_loses_no_event(warehouse):
    early = T - timedelta(days=1)
    bronze = [("a", T, '{"value":5}', T), ("a", T, '{"value":7}', early), ("a", T, '{"value":5}', T),  # repeated ID
              ("b", T, '{"value":1}', T), ("b", T, '{"value":1}', T),  # the same row twice
              ("text", T, '{"value":"abc"}', T), ("null", T, '{"value":null}', T), ("none", T, "{}", T)]
    wh = warehouse(raw_events=bronze, quarantine_events=[], feed_pages=[("p", 0, "", "", T)],
                   feed_events=[("p", 0, 0, "new", TEXT, '{"value":2}')], processed_event_ids=[], pipeline_checkpoints=[])
    gold = recovery.refresh_recovery(wh, "r1", NOW).collect()
    assert [(r.event_count, r.total_value) for r in gold] == [(3, Decimal(10))]
    ids = sorted(r.event_id for r in wh.read("raw_events").collect())
    assert ids == ["a", "b", "new", "none", "null", "text"]
    assert sorted((r.event_id, r.payload, r.copies) for r in wh.read("raw_event_copies").collect()) == [
        ("a", '{"value":5}', 2), ("b", '{"value":1}', 1)]
    assert {r.event_id: r.failure_message for r in wh.read("quarantine_events").collect()} == {
        "text": MSG_NOT_A_NUMBER, "null": MSG_NULL_VALUE}
    for run_id in ("r1", "r2"):  # repeated, and repaired again
        recovery.repair_layers(wh, run_id, NOW)
        assert sorted(r.event_id for r in wh.read("raw_events").collect()) == ids
        assert wh.read("quarantine_events").count() == 2 and wh.read("raw_event_copies").count() == 2


def test_events_on_skipped_pages_land_once(warehouse):
    event = lambda p, page, i: (p, page, 0, i, TEXT, '{"value":1}')
    pages = [("mid", 0, "", "m1", T), ("mid", 1, "m1", "m2", T), ("mid", 2, "m2", "m2", T), ("mid", 3, "m3", "", T),
             ("lost", 0, "", "l1", T), ("lost", 1, "l1", "", T)]
    feed = [event("mid", 0, "a"), event("mid", 1, "b"), event("mid", 3, "d"), event("lost", 0, "e"), ("lost", 0, 1, "f", "junk", "{}")]
    wh = warehouse(feed_pages=pages, feed_events=feed, raw_events=[], quarantine_events=[], processed_event_ids=[("mid", "a", T)],
                   pipeline_checkpoints=[("mid", "m1", T, 4), ("lost", "gone", T, 2)])
    found = sorted(map(tuple, recovery.skipped_page_recovery(wh, "s1", NOW).collect()))
    assert found == [("lost", 0, "expired_cursor", 1, 1, 0), ("lost", 1, "expired_cursor", 0, 0, 0),
                     ("mid", 0, "before_cursor", 0, 0, 1), ("mid", 3, "after_end", 1, 0, 0)]
    assert sorted(r.event_id for r in wh.read("raw_events").collect()) == ["d", "e"]
    cursors = {(r.pipeline_name, r.run_seq): r.cursor for r in wh.read("pipeline_checkpoints").collect()}
    assert cursors == {("mid", 4): "m1", ("lost", 2): "gone", ("lost", 3): ""}
    again = recovery.skipped_page_recovery(wh, "s2", NOW).collect()
    assert all(r.records_ingested == 0 for r in again) and wh.read("raw_events").count() == 2


def test_quarantine_files_are_imported_once_with_damaged_lines_aside(warehouse):
    record = lambda **fields: json.dumps({"pipeline_name": "p", "run_id": "r", **fields}, ensure_ascii=False)
    lines = [record(event_id="é", occurred_at=TEXT, payload={"value": 1}), "  ", '{"event_id": "torn', record(event_id="é", payload="later"),
             record(event_id=7, payload="text"), "{}", "[1]", record(event_id="stored")]
    log = [(i, "f", i, line) for i, line in enumerate(lines)]
    wh = warehouse(quarantine_log=log, quarantine_events=[qrow("stored", "p", "r")])
    found = {r.event_id: r for r in upkeep.quarantine_file_import(wh, wh.read("quarantine_log"), "i1", NOW).collect()}
    assert {i: (r.pipeline_name, r.run_id, r.occurred_at_raw, json.loads(r.payload)) for i, r in found.items()} == {
        "é": ("p", "r", TEXT, {"value": 1}), "7": ("p", "r", "", "text"), "": ("unknown", "unknown", "", None)}
    assert found["é"].occurred_at == T and found["7"].occurred_at is None
    assert upkeep.quarantine_file_import(wh, wh.read("quarantine_log"), "i2", NOW).count() == 0
    assert wh.read("quarantine_events").count() == 4
    assert sorted(r.line_no for r in wh.read("quarantine_damaged_lines").collect()) == [2, 6]


def test_a_longer_window_releases_only_ids_whose_rows_all_pass(warehouse):
    def row(event_id, run, at, rule="freshness", payload='{"value":1}'):
        return (event_id, None, payload, rule, "m", "p", run, T, at, 0, 0)

    may, january = "2026-05-01T10:00:00Z", "2026-01-01T10:00:00Z"
    rows = [row("ok", "r1", may), row("ok", "r2", may), row("old", "r1", january), row("twice", "r1", may, "uniqueness"),
            row("mixed", "r1", may), row("mixed", "r2", may, "required_fields", "{}"), row("known", "r1", may)]
    wh = warehouse(quarantine_events=rows, raw_events=[("known", T, '{"value":9}', T)])
    found = {r.event_id: tuple(r)[1:] for r in upkeep.quarantine_rule_replay(wh, "j1", NOW).collect()}
    assert found == {
        "ok": (2, [], True, True), "old": (1, ["freshness"], False, False), "twice": (1, ["uniqueness"], False, False),
        "mixed": (2, ["required_fields"], False, False), "known": (1, [], True, False)}
    visible = silver_events(wh.read("raw_events"), wh.read("quarantine_events"), wh.read("quarantine_releases"))
    assert sorted(r.event_id for r in visible.collect()) == ["known", "ok"]
    assert not any(r.landed for r in upkeep.quarantine_rule_replay(wh, "j2", NOW).collect())


def test_retention_splits_the_set_and_reports_what_returns(warehouse):
    edge = datetime(2026, 7, 1, 12, 0)  # 14 days before
    old = edge - timedelta(seconds=1)
    stale = "2026-05-01T10:00:00Z"
    processed = [("p", "edge", edge), ("p", "gone", old), ("p", "gone", old), ("p", "again", old), ("p", "again", T), ("q", "x", T)]
    feed = [("p", 0, 0, "gone", stale, '{"value":1}'), ("p", 1, 0, "gone", stale, '{"value":1}'), ("p", 0, 1, "edge", TEXT, '{"value":1}')]
    wh = warehouse(processed_event_ids=processed, feed_events=feed, raw_events=[("gone", T, '{"value":1}', T)], quarantine_events=[])
    assert sorted(map(tuple, upkeep.processed_ids_retention(wh, "k1", NOW).collect())) == [("p", 2, 1, 2, 1), ("q", 1, 0, 0, 0)]
    pairs = lambda name: sorted((r.pipeline_name, r.event_id) for r in wh.read(name).collect())
    assert pairs("processed_event_ids") == [("p", "again"), ("p", "edge"), ("q", "x")]
    assert pairs("processed_id_archive") == [("p", "gone")]
    upkeep.processed_ids_retention(wh, "k1", NOW)  # repeated after a stop
    assert len(pairs("processed_event_ids")) == 3 and len(pairs("processed_id_archive")) == 1


def test_gold_is_restated_when_rows_land_late_or_are_quarantined(spark):
    prepare(spark)
    day = lambda n: datetime(2026, 7, n, 12, 0)
    bronze = [("a", day(1), '{"value":1}', day(1)), ("b", day(1), '{"value":2}', day(3)), ("c", day(1), '{"value":4}', day(2)),
              ("never", day(1), '{"value":"abc"}', day(4)), ("null", day(2), '{"value":null}', day(2)), ("key", day(1), "{}", day(1))]
    quarantine = [qrow(i, "p", "r")[:7] + (day(n), TEXT, 0, 0) for i, n in (("c", 3), ("c", 9), ("never", 4), ("a", 5), ("b", 5))]
    found = gold_restatements(spark.createDataFrame(bronze, schemas.BRONZE), spark.createDataFrame(quarantine, schemas.QUARANTINE))
    on = lambda n: date(2026, 7, n)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (on(1), on(1), 1, Decimal(1), 1, Decimal(1)), (on(1), on(2), 2, Decimal(5), 1, Decimal(4)),
        (on(1), on(3), 2, Decimal(3), 0, Decimal(-2)), (on(1), on(5), 0, None, -2, Decimal(-3)), (on(2), on(2), 1, None, 1, Decimal(0))]


def test_backfill_of_days_lands_what_is_missing_and_leaves_cursors(warehouse):
    on = lambda n: f"2026-07-{n:02}T10:00:00Z"
    feed = [("p", 0, 0, "have", on(10), '{"value":9}'), ("p", 0, 1, "new", on(10), '{"value":2}'), ("q", 0, 0, "new", on(10), '{"value":3}'),
            ("p", 0, 2, "text", on(11), '{"value":"abc"}'), ("p", 0, 3, "text", on(11), '{"value":"abc"}'), ("p", 0, 4, "out", on(12), '{"value":1}')]
    wh = warehouse(feed_events=feed, raw_events=[("have", T, '{"value":1}', T)], quarantine_events=[], processed_event_ids=[("p", "new", T)],
                   pipeline_checkpoints=[("p", "c", T, 3)])
    run = lambda name: sorted(map(tuple, recovery.dated_backfill(wh, date(2026, 7, 10), date(2026, 7, 11), name, NOW).collect()))
    assert run("d1") == [(date(2026, 7, 10), 1, 0, 1, 2, Decimal(1), Decimal(3)), (date(2026, 7, 11), 0, 1, 0, 0, None, None)]
    assert [r[1] for r in run("d2")] == [0, 0]
    assert wh.read("pipeline_checkpoints").count() == 1
    assert {(r.pipeline_name, r.event_id) for r in wh.read("processed_event_ids").collect()} == {("p", "new"), ("q", "new"), ("p", "text")}
