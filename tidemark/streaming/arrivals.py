"""Ingestion of pages and events that arrive as two streams, in any order and grouping.

A page's row and its events can arrive in different micro-batches.  Both wait
until the page can be read: its row and its events are there, and so is every
page before it.  What becomes readable in a batch is one ingestion run, staged
and committed under the batch's name; what still waits is staged with it and
taken up by the next batch.  So results don't depend on how arrivals are
grouped, and a batch repeated after a stop ends as if it had run once.

Nothing tells an empty page from one whose events are late.  Pages without
events are therefore read once the streams have delivered all there is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from tidemark import schemas
from tidemark.operators.routing import route
from tidemark.plans.ingest import SUMMARY_COLUMNS, commit_run, effective_processed, new_bronze_rows, run_summary
from tidemark.sources.feed import latest_checkpoints, page_range
from tidemark.sources.warehouse import Staged, Warehouse

PREFIX = "stream-"
_LAST = "-end"  # the run after a batch that reads pages without events
_PAGE = ["pipeline_name", "page_no"]
_FRAMES = ["pages", "next_pages", "waiting_rows", "ranges", "routed", "bronze", "summary", "accepted"]


def with_readable(pages: DataFrame, rows: DataFrame, next_pages: DataFrame, all_arrived: bool) -> DataFrame:
    """``pages`` with ``ready``: whether a page and all pages since the pipeline's ``next_page`` are complete."""
    pages = pages.dropDuplicates(_PAGE)
    whole = pages.select(*_PAGE) if all_arrived else pages.select(*_PAGE).join(rows.select(*_PAGE).distinct(), _PAGE, "left_semi")
    whole = whole.join(next_pages, "pipeline_name", "left").withColumn("next_page", F.coalesce("next_page", F.lit(0)))
    whole = whole.where("page_no >= next_page")
    # The first stretch of pages without a gap ends at the least page whose successor is missing.
    followed = whole.select("pipeline_name", (F.col("page_no") - 1).alias("page_no"))
    ends = whole.join(followed, _PAGE, "left_anti").groupBy("pipeline_name").agg(F.min("page_no").alias("last"))
    starts = whole.groupBy("pipeline_name").agg(F.min("page_no").alias("first"), F.min("next_page").alias("next_page"))
    stretch = starts.where("first = next_page").join(ends, "pipeline_name").select("pipeline_name", "first", "last")
    ready = F.coalesce(F.col("page_no").between(F.col("first"), F.col("last")), F.lit(False))
    return pages.join(stretch, "pipeline_name", "left").select(*schemas.PAGES.fieldNames(), ready.alias("ready"))


def _runs(wh: Warehouse, before: str | None = None) -> list[str]:
    """Staged streaming runs in order; a batch being repeated doesn't count as the one before itself."""
    runs = [r for r in wh.list_dirs(f"{wh.root}/_staging") if r.startswith(PREFIX) and (before is None or r < before)]
    return [r for r in runs if any(wh.exists(f"{wh.root}/_staging/{r}/{a}/_COMPLETE") for a in wh.list_dirs(f"{wh.root}/_staging/{r}"))]


def _staged(wh: Warehouse, run_id: str) -> Staged:
    return wh.staged(run_id, [(name, None) for name in _FRAMES])


def read_arrivals(wh: Warehouse, run_id: str, now: datetime, pages: DataFrame | None = None, rows: DataFrame | None = None) -> None:
    """One run over what can be read now, counting what waited after the run before; without arrivals all is there."""
    spark, all_arrived = wh.spark, pages is None
    before = _runs(wh, before=run_id)[-1:]
    old = _staged(wh, before[0]) if before else None
    pages = spark.createDataFrame([], schemas.PAGES) if pages is None else pages
    rows = spark.createDataFrame([], schemas.FEED) if rows is None else rows
    next_pages = old["next_pages"] if old else spark.createDataFrame([], "pipeline_name string, next_page long")
    if old:
        pages = pages.unionByName(old["pages"].where("not ready").drop("ready"))
        rows = rows.unionByName(old["waiting_rows"])

    def readable(done: Staged) -> DataFrame:
        return done["pages"].where("ready")

    def followers(done: Staged) -> DataFrame:
        read = readable(done).select("pipeline_name", (F.col("page_no") + 1).alias("next_page"))
        return next_pages.unionByName(read).groupBy("pipeline_name").agg(F.max("next_page").alias("next_page"))

    def read_rows(done: Staged) -> DataFrame:
        in_range = done["ranges"].where("start_page_no is not null").select(
            "pipeline_name", F.explode(F.sequence("start_page_no", "end_page_no")).alias("page_no"))
        resets = wh.read("processed_id_resets") if wh.has("processed_id_resets") else None
        return route(rows.join(in_range, _PAGE, "left_semi"), effective_processed(wh.read("processed_event_ids"), resets), now,
                     keep=("payload", "occurred_at"))

    def accepted(done: Staged) -> DataFrame:
        landed = done["bronze"].select("event_id", F.lit(True).alias("is_new"))
        pairs = done["routed"].where("outcome = 'accepted'").select("event_id", "pipeline_name").distinct()
        return pairs.join(landed, "event_id", "left").withColumn("is_new", F.coalesce("is_new", F.lit(False)))

    staged = wh.staged(run_id, [
        ("pages", lambda done: with_readable(pages, rows, next_pages, all_arrived)),
        ("next_pages", followers),
        ("waiting_rows", lambda done: rows.join(readable(done).select(*_PAGE), _PAGE, "left_anti")),
        ("ranges", lambda done: page_range(readable(done), wh.read("pipeline_checkpoints"), rows)),
        ("routed", read_rows),
        ("bronze", lambda done: new_bronze_rows(done["routed"].where("outcome = 'accepted'"), wh.read("raw_events"), now)),
        ("summary", lambda done: run_summary(done["ranges"], done["routed"], done["bronze"])),
        ("accepted", accepted),
    ])
    wh.append_batch("stream_accepted_ids", staged["accepted"], run_id)
    commit_run(wh, run_id, staged, now)
    wh.touch(f"{wh.root}/_staging/{run_id}/_COMMITTED")


def finish_stopped_run(wh: Warehouse, now: datetime) -> None:
    """Commit a last run that was stopped half way; Spark repeats a stopped batch by itself."""
    last = _runs(wh)[-1:]
    if last and last[0].endswith(_LAST) and not wh.exists(f"{wh.root}/_staging/{last[0]}/_COMMITTED"):
        read_arrivals(wh, last[0], now)


def read_pages_without_events(wh: Warehouse, now: datetime) -> None:
    """Read what still waits after the last batch, taking pages without events as empty."""
    last = _runs(wh)[-1:]
    if last and not last[0].endswith(_LAST) and not _staged(wh, last[0])["pages"].where("not ready").isEmpty():
        read_arrivals(wh, last[0] + _LAST, now)


def ingested(wh: Warehouse) -> DataFrame:
    """Totals of all streaming runs per pipeline, as one batch run would report them.

    An ID that the stream landed counts as inserted for the least pipeline that accepted it, whichever came first.
    """
    last = _runs(wh)[-1:]
    if not last:
        return wh.spark.createDataFrame([], schemas.RUN_SUMMARY)
    state = _staged(wh, last[0])
    names = state["pages"].select("pipeline_name").unionByName(state["next_pages"].select("pipeline_name")).distinct()
    counters = ["pages_read", "records_ingested", "duplicates_skipped", "records_quarantined"]
    runs = wh.read("ingest_runs").where(F.col("run_id").startswith(PREFIX))
    totals = runs.groupBy("pipeline_name").agg(*[F.sum(c).alias(c) for c in counters])
    credit = wh.read("stream_accepted_ids").groupBy("event_id").agg(F.min("pipeline_name").alias("pipeline_name"), F.max("is_new").alias("is_new"))
    inserted = credit.where("is_new").groupBy("pipeline_name").agg(F.count("*").alias("records_inserted"))
    cursors = latest_checkpoints(wh.read("pipeline_checkpoints")).select("pipeline_name", F.col("cursor").alias("final_cursor"))
    out = names.join(totals, "pipeline_name", "left").join(inserted, "pipeline_name", "left").join(cursors, "pipeline_name", "left")
    numbers = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in [*counters, "records_inserted"]]
    return out.select("pipeline_name", *numbers, F.coalesce("final_cursor", F.lit("")).alias("final_cursor")).select(*SUMMARY_COLUMNS)
