"""The refresh and the daily chain on small clean tables."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.test_replay_backfill import base_folder
from tidemark.functions.payload import payload_keys
from tidemark.plans.refresh import current_gold, daily_batch_run, medallion_refresh
from tidemark.sources.warehouse import Warehouse

NOW = datetime(2026, 7, 15, 12, 0, tzinfo=timezone.utc)
T = datetime(2026, 7, 10, 10, 0)


def warehouse(spark, **tables):
    return Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-wh-"), base=base_folder(spark, tables))


def test_the_last_refresh_is_read_and_a_failed_one_changes_nothing(spark):
    wh = warehouse(spark, raw_events=[("a", T, '{"value": 5}', T)], quarantine_events=[])
    bronze = lambda i, v: spark.createDataFrame([(i, T, '{"value": %s}' % v, T)], wh.read("raw_events").schema)
    totals = []
    for i in range(4):  # the same clock each time
        assert medallion_refresh(wh, NOW).published
        totals.append(current_gold(wh).first().event_count)
        wh.append("raw_events", bronze(f"n{i}", 1))
    assert totals == [1, 2, 3, 4]
    wh.append("raw_events", bronze("a", 7))  # a repeated ID fails the unique tests
    result = medallion_refresh(wh, NOW)
    assert not result.published and result.error is not None
    assert current_gold(wh).first().event_count == 4


def test_daily_chain_skips_what_follows_a_failure(spark):
    feed = [("p", 0, 0, "x", "2026-07-10T10:00:00Z", '{"value": "abc"}')]  # accepted, but not a number
    wh = warehouse(spark, feed_events=feed, feed_pages=[("p", 0, "", "", T)], raw_events=[], quarantine_events=[])
    statuses = {r.stage: r.status for r in daily_batch_run(wh, "day-1", NOW).collect()}
    assert statuses == {"ingest": "succeeded", "refresh": "failed", "contracts": "skipped"}


def test_only_one_whole_object_counts_as_an_object(spark):
    texts = ['{"value":1}', '{"value":1,"value":2}', '{"value":1} x', '{"value":1}{"value":2}', '{"value":1}}', "{'value':1}", "[1]", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, p string").select("i", payload_keys(F.col("p")).isNotNull().alias("ok"))
    assert {r.i for r in rows.collect() if r.ok} == {0, 1}
