import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.routing import route
from tidemark.plans import ingest
from tidemark.sources.warehouse import Warehouse

NOW = datetime(2026, 7, 15, 12, 0, tzinfo=timezone.utc)


def v(x):
    return '{"value": %s}' % x


def make_warehouse(spark, events, pages):
    """A warehouse over a fresh base folder holding only the given feed."""
    base = tempfile.mkdtemp(prefix="tidemark-base-")
    spark.createDataFrame(events, schemas.FEED).write.parquet(f"{base}/feed_events.parquet")
    page_rows = [(p, n, c, nc, datetime(2026, 7, 15, 8, 0)) for p, n, c, nc in pages]
    spark.createDataFrame(page_rows, schemas.PAGES).write.parquet(f"{base}/feed_pages.parquet")
    return Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-wh-"), base=base)


TWO_PAGES = (
    [("p", 0, 0, "a", "2026-07-01T10:00:00Z", v(1)), ("p", 0, 1, "b", "2026-07-01T10:05:00Z", v(2)),
     ("p", 1, 0, "c", "2026-07-01T10:10:00Z", v(3))],
    [("p", 0, "", "p2"), ("p", 1, "p2", "")],
)


def summary(df):
    return {r.pipeline_name: r.asDict() for r in df.collect()}


def test_two_pages_then_rerun(spark):
    wh = make_warehouse(spark, *TWO_PAGES)
    first = summary(ingest.incremental_ingest(wh, "r1", NOW))["p"]
    assert (first["pages_read"], first["records_ingested"], first["duplicates_skipped"]) == (2, 3, 0)
    assert first["final_cursor"] == "p2" and first["records_inserted"] == 3
    ids = {r.event_id for r in wh.read("processed_event_ids").collect()}
    assert ids == {"a", "b", "c"}
    again = summary(ingest.incremental_ingest(wh, "r2", NOW))["p"]
    assert (again["pages_read"], again["records_ingested"], again["duplicates_skipped"]) == (1, 0, 1)
    assert again["records_inserted"] == 0
    assert wh.read("raw_events").count() == 3


def test_page_limit_saves_next_cursor(spark):
    wh = make_warehouse(spark, *TWO_PAGES)
    s = summary(ingest.incremental_ingest(wh, "r1", NOW, max_pages=1))["p"]
    assert (s["pages_read"], s["records_ingested"], s["final_cursor"]) == (1, 2, "p2")
    assert {r.event_id for r in wh.read("processed_event_ids").collect()} == {"a", "b"}
    cur = wh.read("pipeline_checkpoints").orderBy(F.desc("run_seq")).first()
    assert cur.cursor == "p2"


def test_mixed_page_quarantines_and_marks_processed(spark):
    events = [("p", 0, 0, "good-1", "2026-07-01T10:00:00Z", v(1)), ("p", 0, 1, "bad-1", "2026-07-01T10:01:00Z", "{}"),
              ("p", 0, 2, "good-2", "2026-07-01T10:02:00Z", v(2))]
    wh = make_warehouse(spark, events, [("p", 0, "", "")])
    s = summary(ingest.incremental_ingest(wh, "r1", NOW))["p"]
    assert (s["records_ingested"], s["records_quarantined"]) == (2, 1)
    q = wh.read("quarantine_events").collect()
    assert [(r.event_id, r.failed_rule, r.run_id) for r in q] == [("bad-1", "required_fields", "r1")]
    assert {r.event_id for r in wh.read("processed_event_ids").collect()} == {"good-1", "bad-1", "good-2"}


def test_strict_mode_fails_the_pipeline_and_lands_nothing(spark):
    events = [("p", 0, 0, "good-1", "2026-07-01T10:00:00Z", v(1)), ("p", 0, 1, "bad-1", "2026-07-01T10:01:00Z", "{}"),
              ("q", 0, 0, "fine", "2026-07-01T10:00:00Z", v(5))]
    wh = make_warehouse(spark, events, [("p", 0, "", ""), ("q", 0, "", "")])
    rows = ingest.strict_ingest(wh, "s1", NOW)
    with pytest.raises(ingest.PipelinesFailed, match="^1 pipeline.*p: .*required_fields"):
        ingest.raise_for_failed_pipelines(rows)
    ingest.raise_for_failed_pipelines(rows.where("pipeline_name = 'q'"))
    out = summary(rows)
    assert out["p"]["status"] == "failed" and "required_fields" in out["p"]["error_message"]
    assert out["p"]["records_ingested"] == 0
    assert out["q"]["status"] == "succeeded" and out["q"]["records_ingested"] == 1
    assert {r.event_id for r in wh.read("raw_events").collect()} == {"fine"}


def test_a_run_leaves_stored_ids_where_they_are(spark, sf001):
    """Only the run's own rows are shuffled: no exchange stands above the scan of the stored IDs."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-wh-"), base=sf001)
    wh.processed.create(wh.read("processed_event_ids"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        routed = route(wh.read("feed_events"), wh.read("processed_event_ids"))
        plan = routed._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    depth = len(plan[scan]) - len(plan[scan].lstrip(" :+-"))
    for line in reversed(plan[:scan]):
        here = len(line) - len(line.lstrip(" :+-"))
        if here < depth:
            depth = here
            assert "Exchange" not in line
            if "Join" in line:
                break


@pytest.mark.parametrize("split", [1])
def test_split_at_page_boundary_gives_same_bronze(spark, split):
    one = make_warehouse(spark, *TWO_PAGES)
    ingest.incremental_ingest(one, "r1", NOW).collect()
    two = make_warehouse(spark, *TWO_PAGES)
    ingest.incremental_ingest(two, "r1", NOW, max_pages=split).collect()
    ingest.incremental_ingest(two, "r2", NOW).collect()
    def ids(wh):
        return sorted(r.event_id for r in wh.read("raw_events").collect())

    assert ids(one) == ids(two)
