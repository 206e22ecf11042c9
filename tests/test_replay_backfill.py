import tempfile
from datetime import datetime, timedelta, timezone



from tidemark import schemas
from tidemark.operators.models import silver_events
from tidemark.plans import ingest, replay
from tidemark.sources.warehouse import Warehouse

NOW = datetime(2026, 7, 15, 12, 0, tzinfo=timezone.utc)
T = datetime(2026, 7, 10, 10, 0)


def base_folder(spark, tables):
    base = tempfile.mkdtemp(prefix="tidemark-base-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def qrow(event_id, pipeline, run, rule="required_fields"):
    return (event_id, T, "{}", rule, "m", pipeline, run, T, "2026-07-10T10:00:00Z", 0, 0)


def test_replay_lands_passing_fixes_and_releases_their_ids(spark):
    fixes = [
        (1, "p", "a", "r1", "2026-07-10T10:00:00Z", '{"value": 5}', "ops", T),
        (2, "p", "a", "r1", "2026-07-10T10:00:00Z", "{}", "ops", T - timedelta(hours=1)),
        (3, "p", "b", "r1", "junk", '{"value": 1}', "ops", T),
        (4, "p", "c", "r9", "2026-07-10T10:00:00Z", '{"value": 1}', "ops", T),
        (5, "p", "d", "r1", "2026-07-10T10:00:00Z", '{"value": 2}', "ops", T),
    ]
    bronze = [("d", T, '{"value": 9}', T)]
    quarantine = [qrow("a", "p", "r1"), qrow("a", "q", "r2", "uniqueness"), qrow("b", "p", "r1"), qrow("d", "p", "r1")]
    base = base_folder(spark, {"quarantine_fixes": fixes, "raw_events": bronze, "quarantine_events": quarantine})
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-wh-"), base=base)
    out = {r.fix_id: r for r in replay.quarantine_replay(wh, "fix-1", NOW).collect()}
    assert set(out) == {1, 3, 4, 5}
    assert out[1].matched and out[1].passed and out[1].landed
    assert out[3].matched and out[3].passed is False and out[3].failed_rule == "schema" and not out[3].landed
    assert not out[4].matched and out[4].passed is None and not out[4].landed
    assert out[5].passed and not out[5].landed
    silver = silver_events(wh.read("raw_events"), wh.read("quarantine_events"), wh.read("quarantine_releases"))
    assert sorted(r.event_id for r in silver.collect()) == ["a", "d"]
    assert wh.read("quarantine_events").count() == 4
    again = replay.quarantine_replay(wh, "fix-1", NOW).collect()
    assert len(again) == 4 and wh.read("raw_events").count() == 2


def test_backfill_resets_one_pipeline_and_keeps_bronze_unique(spark):
    old = datetime(2026, 5, 1, 10, 0)
    feed = [("p", 0, 0, "x", "2026-05-01T10:00:00Z", '{"value": 1}'), ("p", 0, 1, "y", "2026-07-10T10:00:00Z", '{"value": 2}'),
            ("q", 0, 0, "z", "2026-07-10T10:00:00Z", '{"value": 3}')]
    pages = [("p", 0, "", "", T), ("q", 0, "", "", T)]
    tables = {
        "feed_events": feed, "feed_pages": pages,
        "raw_events": [("x", old, '{"value": 1}', old), ("y", T, '{"value": 2}', T)],
        "processed_event_ids": [("p", "x", old), ("p", "y", T), ("q", "z", T)],
        "pipeline_checkpoints": [("p", "", T, 1), ("q", "", T, 1)],
    }
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-wh-"), base=base_folder(spark, tables))
    row = ingest.backfill_reset(wh, "p", "bf-1", NOW).collect()
    assert [(r.pipeline_name, r.records_ingested, r.records_inserted, r.duplicates_skipped) for r in row] == [("p", 2, 0, 0)]
    assert sorted(r.event_id for r in wh.read("raw_events").collect()) == ["x", "y"]
    assert wh.read("quarantine_events").count() == 0
    state = ingest.State.of(wh)
    live = ingest.effective_processed(state.processed, state.resets)
    assert sorted((r.pipeline_name, r.event_id) for r in live.select("pipeline_name", "event_id").distinct().collect()) == [
        ("p", "x"), ("p", "y"), ("q", "z")]
    again = ingest.backfill_reset(wh, "p", "bf-1", NOW).collect()  # a repeated call changes nothing
    assert again == row and wh.read("raw_events").count() == 2
    rerun = {r.pipeline_name: r for r in ingest.incremental_ingest(wh, "after", NOW).collect()}
    assert rerun["p"].records_ingested == 0 and rerun["q"].records_ingested == 0
    assert wh.read("raw_events").count() == 2 and wh.read("quarantine_events").count() == 0
