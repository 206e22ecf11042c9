import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import models
from tidemark.plans import ingest, refresh
from tidemark.sources.tables import TableFolder
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import jobs as streams


def split_files(df, column, parts):
    """Write ``df`` as several Parquet files by ranges of ``column``, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="tidemark-stream-src-")
    hi = df.agg(F.max(column)).first()[0] or 0
    step = hi // parts + 1
    for i in range(parts):
        key = F.coalesce(F.col(column), F.lit(0))
        chunk = df.where((key >= i * step) & (key < (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder + "/part-*"


def fresh_wh(spark, base=None):
    return Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-wh-"), base=base)


def test_stream_dedup_emits_each_id_once_across_restarts(spark, sf001):
    feed = TableFolder(spark, sf001).feed_events
    src = split_files(feed, "pos", 4)
    wh = fresh_wh(spark)
    first = streams.stream_dedup(spark, wh, src, max_files=1)
    again = streams.stream_dedup(spark, wh, src, max_files=1)
    expected = feed.select(F.coalesce("event_id", F.lit("")).alias("k")).distinct().count()
    assert first.count() == expected and again.count() == expected
    assert again.select("event_id").distinct().count() == expected
    bad = again.join(feed.withColumn("event_id", F.coalesce("event_id", F.lit(""))),
                     ["event_id", "pipeline_name", "page_no", "pos"], "left_anti")
    assert bad.count() == 0


def summary(df):
    return sorted(tuple(r) for r in df.collect())


TABLES = {
    "raw_events": ["event_id"],
    "quarantine_events": ["pipeline_name", "event_id", "failed_rule", "page_no", "pos"],
    "processed_event_ids": ["pipeline_name", "event_id"],
}


def contents(wh):
    return {name: sorted(map(repr, wh.read(name).select(*columns).collect())) for name, columns in TABLES.items()}


def parts(df, folder, groups):
    """One file per group of pages, written in the groups' order; ``groups`` lists page numbers."""
    for i, pages in enumerate(groups):
        df.where(F.col("page_no").isin(list(pages))).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder + "/part-*"


def test_stream_ingest_equals_one_batch_run(spark, sf001):
    t = TableFolder(spark, sf001)
    last = t.feed_pages.agg(F.max("page_no")).first()[0]
    batch_wh = fresh_wh(spark, sf001)
    expected = summary(ingest.incremental_ingest(batch_wh, "once"))
    folder, wh = tempfile.mkdtemp(prefix="tidemark-stream-src-"), fresh_wh(spark, sf001)
    # Events arrive last pages first, pages in order: most of each waits for the other.
    pages = parts(t.feed_pages, f"{folder}/pages", [range(0, 3), range(3, last + 1)])
    events = parts(t.feed_events, f"{folder}/events", [range(5, last + 1), range(2, 5), range(0, 2)])
    assert summary(streams.stream_ingest(spark, wh, pages, events, max_files=1)) == expected
    assert contents(wh) == contents(batch_wh)
    assert summary(streams.stream_ingest(spark, wh, pages, events, max_files=1)) == expected
    assert contents(wh) == contents(batch_wh)


def small_feed(spark):
    """Two pipelines that share IDs, and one empty page."""
    when, ok = "2026-07-10T10:00:00Z", '{"value": 1}'
    feed = [(p, page, pos, i, when, ok) for p, page, ids in (
        ("a", 0, "xyx"), ("a", 2, "xw"), ("b", 0, "yv"), ("b", 1, "wwu")) for pos, i in enumerate(ids)]
    pages = [("a", 0, "", "a1", None), ("a", 1, "a1", "a2", None), ("a", 2, "a2", "", None), ("b", 0, "", "b1", None), ("b", 1, "b1", "b1", None)]
    return spark.createDataFrame(feed, schemas.FEED), spark.createDataFrame(pages, schemas.PAGES)


def test_a_stop_inside_a_batch_changes_no_result(spark, monkeypatch):
    feed, pages = small_feed(spark)
    base = tempfile.mkdtemp(prefix="tidemark-base-")
    feed.write.parquet(f"{base}/feed_events.parquet")
    pages.write.parquet(f"{base}/feed_pages.parquet")
    batch_wh = fresh_wh(spark, base)
    expected = summary(ingest.incremental_ingest(batch_wh, "once"))
    assert [(r[0], r[5]) for r in expected] == [("a", 3), ("b", 2)]

    later = F.col("pipeline_name") == "b"
    folder = tempfile.mkdtemp(prefix="tidemark-stream-src-")
    for name, df in (("events", feed), ("pages", pages)):
        for i, part in enumerate([later, ~later]):
            df.where(part).coalesce(1).write.parquet(f"{folder}/{name}/part-{i}")
    source = f"{folder}/pages/part-*", f"{folder}/events/part-*"
    wh, append, writes = fresh_wh(spark, base), Warehouse.append, 0

    def stopping(self, name, rows, key=None):
        nonlocal writes
        writes += 1
        if writes in (3, 10):  # inside the batch, and inside the run after it that takes the empty page
            raise RuntimeError("stopped")
        append(self, name, rows, key)

    monkeypatch.setattr(Warehouse, "append", stopping)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            streams.stream_ingest(spark, wh, *source)
    assert summary(streams.stream_ingest(spark, wh, *source)) == expected
    assert contents(wh) == contents(batch_wh)


def test_stream_and_refresh_publish_gold_in_one_warehouse(spark):
    day, ok = datetime(2026, 7, 1, 10), '{"value": 2}'
    folder, wh = tempfile.mkdtemp(prefix="tidemark-stream-src-"), fresh_wh(spark)
    spark.createDataFrame([], schemas.QUARANTINE).write.parquet(f"{folder}/quarantine/part-0")
    for i in range(3):
        spark.createDataFrame([(f"e{i}", day, ok, day)], schemas.BRONZE).write.parquet(f"{folder}/bronze/part-{i}")
        streams.stream_daily_metrics(spark, wh, f"{folder}/bronze/part-*", f"{folder}/quarantine/part-*")
        assert refresh.current_gold(wh).first().event_count == i + 1
        assert refresh.medallion_refresh(wh).published
        assert refresh.current_gold(wh).first().event_count == i + 1
    wh.append("raw_events", spark.createDataFrame([("late", day, ok, day)], schemas.BRONZE))
    assert refresh.publish_daily_metrics(wh).first().event_count == 4


def test_stream_quarantine_counts(spark, sf001):
    q = TableFolder(spark, sf001).quarantine_events
    src = split_files(q, "pos", 3)
    got = {(r.pipeline_name, r.failed_rule): (r.n, r.last_quarantined_at)
           for r in streams.stream_quarantine_counts(spark, fresh_wh(spark), src, max_files=1).collect()}
    exp = {(r.pipeline_name, r.failed_rule): (r.n, r.t) for r in q.groupBy("pipeline_name", "failed_rule").agg(
        F.count(F.lit(1)).alias("n"), F.max("quarantined_at").alias("t")).collect()}
    assert got == exp


def test_stream_daily_metrics_equals_batch_gold(spark, sf001):
    t = TableFolder(spark, sf001)
    expected = sorted(map(tuple, models.daily_event_metrics(models.silver_events(t.raw_events, t.quarantine_events)).collect()))
    wh = fresh_wh(spark)
    bronze_src = split_files(t.raw_events.withColumn("_d", F.dayofmonth("ingested_at")), "_d", 3)
    quarantine_src = split_files(t.quarantine_events, "pos", 2)
    got = streams.stream_daily_metrics(spark, wh, bronze_src, quarantine_src, max_files=1)
    assert sorted(map(tuple, got.collect())) == expected
    again = streams.stream_daily_metrics(spark, wh, bronze_src, quarantine_src, max_files=1)
    assert sorted(map(tuple, again.collect())) == expected
    assert os.path.basename(sf001) == "sf0.001"


def test_late_quarantine_hides_an_old_day_and_precision_survives(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-stream-src-")
    old, ing = datetime(2026, 6, 1, 10), datetime(2026, 7, 1)
    spark.createDataFrame([("a", old, '{"value": 0.123456789}', ing), ("b", old, '{"value": 1}', ing),
                           ("c", datetime(2026, 7, 2), '{"value": "abc"}', ing)], schemas.BRONZE) \
        .coalesce(1).write.parquet(f"{folder}/bronze/part-0")
    q = [("b", None, "{}", "schema", "m", "p", "r", ing, "x", 0, 0), ("c", None, "{}", "schema", "m", "p", "r", ing, "x", 0, 1)]
    spark.createDataFrame(q, schemas.QUARANTINE).coalesce(1).write.parquet(f"{folder}/quarantine/part-0")
    got = streams.stream_daily_metrics(spark, fresh_wh(spark), f"{folder}/bronze/part-*", f"{folder}/quarantine/part-*",
                                       max_files=1).collect()
    assert [(r.event_date, r.event_count, str(r.total_value)) for r in got] == [(datetime(2026, 6, 1), 1, "0.123456789")]
