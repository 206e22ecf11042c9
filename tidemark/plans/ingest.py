"""Ingestion runs over stored pages: plan, stage, commit.

A run resolves each pipeline's page range, routes the rows on those pages
against the pipeline's processed IDs, and commits in a fixed order:
quarantine rows, bronze rows, processed IDs, one run row per pipeline, and
the new cursors last.  Everything the commit writes is first staged under
the run's ID, so a retry after a stop at any write reuses the same routing
and, because every append skips keys already stored, ends equal to one
clean run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.routing import route
from tidemark.operators.rules import DEFAULT_MAX_AGE, DEFAULT_NOW, page_results
from tidemark.plans.flagship import first_accepted_per_id, routed_quarantine_rows
from tidemark.functions import id_key
from tidemark.sources.feed import page_range, pages_in_range
from tidemark.session import new_work_folder
from tidemark.sources.quarantine_files import append_run_lines, quarantine_file_summary, quarantine_lines, read_run_lines
from tidemark.sources.warehouse import Warehouse

SUMMARY_COLUMNS = ["pipeline_name", "pages_read", "records_ingested", "duplicates_skipped",
                   "records_quarantined", "records_inserted", "final_cursor"]


@dataclass
class State:
    """The tables a run reads."""
    pages: DataFrame
    feed: DataFrame
    checkpoints: DataFrame
    processed: DataFrame
    bronze: DataFrame
    quarantine: DataFrame | None = None
    runs: DataFrame | None = None
    resets: DataFrame | None = None

    @classmethod
    def of(cls, wh: Warehouse) -> "State":
        return cls(wh.read("feed_pages"), wh.read("feed_events"), wh.read("pipeline_checkpoints"),
                   wh.read("processed_event_ids"), wh.read("raw_events"), wh.read("quarantine_events"),
                   wh.read("ingest_runs"), wh.read("processed_id_resets") if wh.has("processed_id_resets") else None)


def effective_processed(processed: DataFrame, resets: DataFrame | None) -> DataFrame:
    """Processed IDs that still count: those recorded at or after the pipeline's latest reset."""
    if resets is None:
        return processed
    marks = resets.groupBy("pipeline_name").agg(F.max("run_seq").alias("_reset"))
    seq = F.coalesce(F.col("run_seq"), F.lit(0)) if "run_seq" in processed.columns else F.lit(0)
    return processed.join(marks, "pipeline_name", "left").where(seq >= F.coalesce(F.col("_reset"), F.lit(0))).drop("_reset")


def new_bronze_rows(accepted: DataFrame, bronze: DataFrame, ingested_at: datetime) -> DataFrame:
    """Accepted IDs not yet in bronze, one row each (least pipeline, page, pos wins), with the winning pipeline."""
    best = accepted.groupBy("event_id").agg(
        F.min(F.struct("pipeline_name", "page_no", "pos", F.col("_ts").alias("occurred_at"), "payload")).alias("_w"))
    fresh = best.join(bronze.select("event_id").distinct(), "event_id", "left_anti")
    return fresh.select(
        "event_id", F.col("_w.occurred_at").alias("occurred_at"), F.col("_w.payload").alias("payload"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"), F.col("_w.pipeline_name").alias("winner_pipeline"))


def run_summary(ranges: DataFrame, routed: DataFrame, inserted: DataFrame) -> DataFrame:
    """One row per pipeline of the page table: pages, routing counts, inserted IDs and the cursor to save."""
    counts = routed.groupBy("pipeline_name").agg(
        F.count_if(F.col("outcome") == "accepted").alias("records_ingested"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicates_skipped"),
        F.count_if(F.col("outcome") == "quarantined").alias("records_quarantined"))
    ins = inserted.groupBy(F.col("winner_pipeline").alias("pipeline_name")).agg(
        F.count(F.lit(1)).alias("records_inserted"))
    out = ranges.join(counts, "pipeline_name", "left").join(ins, "pipeline_name", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "pipeline_name", "pages_read",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("records_ingested", "duplicates_skipped", "records_quarantined", "records_inserted")],
        "final_cursor", "current_seq", "start_page_no")


def ingestion_summary(state: State, now: datetime = DEFAULT_NOW, max_pages: int | None = None) -> DataFrame:
    """The run rows an ingestion would report; only the page ranges and the routing are kept for the time being."""
    spark = state.pages.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = new_work_folder(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    ranges = kept(page_range(state.pages, state.checkpoints, state.feed, max_pages), "page-ranges")
    processed = effective_processed(state.processed, state.resets)
    routed = kept(route(pages_in_range(state.feed, ranges), processed, now).select("pipeline_name", "event_id", "outcome"), "routed")
    # Who inserts an ID is known without its row: the least pipeline that accepts it.
    accepted = routed.where(F.col("outcome") == "accepted").groupBy("event_id").agg(F.min("pipeline_name").alias("winner_pipeline"))
    inserted = accepted.join(state.bronze.select("event_id").distinct(), "event_id", "left_anti")
    return run_summary(ranges, routed, inserted).select(*SUMMARY_COLUMNS)


def _next_run_seq(runs: DataFrame | None) -> DataFrame | None:
    if runs is None:
        return None
    return runs.groupBy("pipeline_name").agg(F.max("run_seq").alias("_last_run_seq"))


def commit_run(
    wh: Warehouse,
    run_id: str,
    staged: dict[str, DataFrame],
    now: datetime,
    quarantine: bool = True,
    retry: bool | None = None,
) -> None:
    """Append the staged run in order.

    On a retry (the staging of an earlier attempt is reused) each append
    skips keys already stored.  A first attempt cannot meet its own keys:
    its run ID and run_seq are new and its bronze rows were checked against
    bronze when staged, so it appends without the extra anti-joins.
    """
    if retry is None:
        retry = not getattr(staged, "fresh", False)

    def keyed(cols: list[str]) -> list[str] | None:
        return cols if retry else None

    routed, bronze_rows, summary = staged["routed"], staged["bronze"], staged["summary"]
    seq = summary.select("pipeline_name", (F.col("current_seq") + 1).alias("run_seq"))
    if quarantine:
        q = routed_quarantine_rows(routed.where(F.col("outcome") == "quarantined"), run_id, now)
        wh.append("quarantine_events", q, key=keyed(["pipeline_name", "event_id", "run_id"]))
    wh.append("raw_events", bronze_rows.drop("winner_pipeline"), key=keyed(["event_id"]))
    handled = routed.where(F.col("outcome").isin("accepted", "quarantined")).select(
        "pipeline_name", F.col("_key").alias("event_id")).distinct()
    ids = handled.join(seq, "pipeline_name").withColumn("processed_at", F.lit(now).cast("timestamp"))
    wh.append("processed_event_ids", ids, key=keyed(["pipeline_name", "event_id", "run_seq"]))
    last = _next_run_seq(wh.read("ingest_runs"))
    run_rows = summary.join(last, "pipeline_name", "left").select(
        "pipeline_name", F.lit(run_id).alias("run_id"),
        (F.coalesce(F.col("_last_run_seq"), F.lit(0)) + 1).alias("run_seq"),
        F.lit(now).cast("timestamp").alias("started_at"), F.lit(now).cast("timestamp").alias("finished_at"),
        F.lit("succeeded").alias("status"), "pages_read", "records_ingested", "duplicates_skipped",
        "records_quarantined", "records_inserted", "final_cursor", F.lit(None).cast("string").alias("error_message"))
    wh.append("ingest_runs", run_rows, key=keyed(["pipeline_name", "run_id"]))
    cursors = summary.where(F.col("pages_read") > 0).select(
        "pipeline_name", F.col("final_cursor").alias("cursor"), F.lit(now).cast("timestamp").alias("updated_at"),
        (F.col("current_seq") + 1).alias("run_seq"))
    wh.append("pipeline_checkpoints", cursors, key=keyed(["pipeline_name", "run_seq"]))


def stage_run(
    wh: Warehouse,
    run_id: str,
    state: State,
    now: datetime,
    max_pages: int | None = None,
    validate: bool = True,
    trusted_ids: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Route and stage a run under its ID (reused as is on a retry)."""
    def ranges(_):
        return page_range(state.pages, state.checkpoints, state.feed, max_pages)

    def routed(done):
        rows = pages_in_range(state.feed, done["ranges"])
        processed = effective_processed(state.processed, state.resets)
        return route(rows, processed, now, validate=validate, keep=("payload", "occurred_at"), trusted_ids=trusted_ids)

    def bronze(done):
        return new_bronze_rows(done["routed"].where(F.col("outcome") == "accepted"), state.bronze, now)

    def summary(done):
        return run_summary(done["ranges"], done["routed"], done["bronze"])

    return wh.staged(run_id, [("ranges", ranges), ("routed", routed), ("bronze", bronze), ("summary", summary)])


def incremental_ingest(
    wh: Warehouse,
    run_id: str,
    now: datetime = DEFAULT_NOW,
    max_pages: int | None = None,
    validate: bool = True,
    quarantine: bool = True,
) -> DataFrame:
    """One ingestion run over all pipelines; returns one summary row per pipeline."""
    wh.processed.create(wh.read("processed_event_ids"))
    staged = stage_run(wh, run_id, State.of(wh), now, max_pages, validate)
    commit_run(wh, run_id, staged, now, quarantine)
    return staged["summary"].select(*SUMMARY_COLUMNS)


def file_quarantine_run(wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """A run in file mode: rejects go to quarantine files, nothing lands; returns the report on all files.

    Cursors and processed IDs are saved after the rejects, so a stopped run is repeated whole and writes its lines once.
    """
    wh.processed.create(wh.read("processed_event_ids"))
    state = State.of(wh)

    def routed(done):
        return route(pages_in_range(state.feed, done["ranges"]), effective_processed(state.processed, state.resets), now,
                     keep=("payload", "occurred_at"))

    staged = wh.staged(run_id, [
        ("ranges", lambda done: page_range(state.pages, state.checkpoints, state.feed)),
        ("routed", routed),
        ("bronze", lambda done: new_bronze_rows(done["routed"].limit(0), state.bronze, now)),
        ("summary", lambda done: run_summary(done["ranges"], done["routed"], done["bronze"])),
    ])
    append_run_lines(wh, quarantine_lines(staged["routed"].where(F.col("outcome") == "quarantined"), run_id), run_id)
    commit_run(wh, run_id, staged, now, quarantine=False)
    return quarantine_file_summary(read_run_lines(wh))


# Strict mode -----------------------------------------------------------------

def strict_candidates(ranges: DataFrame, feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Rows a strict run checks: on read pages, not processed, ID not on an earlier read page."""
    rows = pages_in_range(feed, ranges).withColumn("_key", id_key(F.col("event_id")))
    seen = processed.select("pipeline_name", id_key(F.col("event_id")).alias("_key")).distinct().withColumn("_p", F.lit(True))
    first_page = rows.groupBy("pipeline_name", "_key").agg(F.min("page_no").alias("_first_page"))
    rows = rows.join(first_page, ["pipeline_name", "_key"]).join(seen, ["pipeline_name", "_key"], "left")
    return rows.where(F.col("_p").isNull() & (F.col("page_no") == F.col("_first_page"))).drop("_p", "_first_page")


def strict_gate(state: State, now: datetime = DEFAULT_NOW, max_age: timedelta = DEFAULT_MAX_AGE) -> DataFrame:
    """Per pipeline: whether its pages pass the suite, the first failing page and the run's error text."""
    ranges = page_range(state.pages, state.checkpoints, state.feed, None)
    rows = strict_candidates(ranges, state.feed, effective_processed(state.processed, state.resets))
    failed = page_results(rows, now, max_age).withColumn("_failed", F.filter("results", lambda r: ~r["passed"]))
    text = F.array_join(F.transform("_failed", lambda r: F.concat_ws(": ", r["rule"], r["message"])), "; ")
    # A filter would be moved below the results and compute them twice.
    first_bad = failed.groupBy("pipeline_name").agg(
        F.min(F.when(F.size("_failed") > 0, F.struct("page_no", text.alias("text")))).alias("_first"))
    out = ranges.select("pipeline_name").join(first_bad, "pipeline_name", "left")
    return out.select("pipeline_name", F.col("_first").isNull().alias("passed"), F.col("_first.page_no").alias("failed_page_no"),
                      F.col("_first.text").alias("error_message"))


def strict_ingest(wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Ingestion without a quarantine: a pipeline whose pages fail the suite lands nothing."""
    state = State.of(wh)

    def gate(_):
        return strict_gate(state, now)

    def ranges(_):
        return page_range(state.pages, state.checkpoints, state.feed, None)

    def routed(done):
        ok = done["gate"].where(F.col("passed")).select("pipeline_name")
        rows = pages_in_range(state.feed, done["ranges"]).join(ok, "pipeline_name")
        r = route(rows, effective_processed(state.processed, state.resets), now, validate=False,
                  keep=("payload", "occurred_at"))
        # Without a quarantine an in-page repeat is not split off: the suite already passed.
        return r.withColumn("outcome", F.when(F.col("outcome") == "quarantined", F.lit("duplicate"))
                            .otherwise(F.col("outcome"))).withColumn("failed_rule", F.lit(None).cast("string")) \
            .withColumn("failure_message", F.lit(None).cast("string"))

    def bronze(done):
        return new_bronze_rows(done["routed"].where(F.col("outcome") == "accepted"), state.bronze, now)

    def summary(done):
        s = run_summary(done["ranges"], done["routed"], done["bronze"])
        return s.join(done["gate"].select("pipeline_name", "passed", "error_message"), "pipeline_name")

    staged = wh.staged(run_id, [("gate", gate), ("ranges", ranges), ("routed", routed), ("bronze", bronze),
                                ("summary", summary)])
    ok = staged["summary"].where(F.col("passed"))
    commit_run(wh, run_id, {"routed": staged["routed"], "bronze": staged["bronze"], "summary": ok}, now,
               quarantine=False, retry=not staged.fresh)
    s = staged["summary"]
    failed = ~F.col("passed")
    zero = F.lit(0).cast("long")
    cur = staged["ranges"].select("pipeline_name", "current_cursor")
    return s.join(cur, "pipeline_name").select(
        "pipeline_name", F.when(failed, F.lit("failed")).otherwise(F.lit("succeeded")).alias("status"),
        F.when(failed, F.col("error_message")).alias("error_message"),
        *[F.when(failed, zero).otherwise(F.col(c)).alias(c) for c in
          ("pages_read", "records_ingested", "duplicates_skipped", "records_quarantined", "records_inserted")],
        F.when(failed, F.col("current_cursor")).otherwise(F.col("final_cursor")).alias("final_cursor"))


class PipelinesFailed(RuntimeError):
    """Raised after a strict run in which pages of some pipelines failed the quality suite."""

    def __init__(self, failed: dict[str, str]):
        self.failed = failed
        super().__init__(f"{len(failed)} pipeline(s) failed: " + "; ".join(f"{name}: {text}" for name, text in failed.items()))


def raise_for_failed_pipelines(summary: DataFrame) -> None:
    """Raise PipelinesFailed if the summary of a strict run has a failed pipeline."""
    rows = summary.where(F.col("status") == "failed").select("pipeline_name", "error_message").orderBy("pipeline_name").collect()
    if rows:
        raise PipelinesFailed({r.pipeline_name: r.error_message for r in rows})


# Backfill ----------------------------------------------------------------------

def backfill_reset(wh: Warehouse, pipeline_name: str, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Forget one pipeline's processed IDs and cursor, then re-ingest its stored pages.

    The reset is appended as marks (nothing is deleted): a reset row masks
    the pipeline's earlier processed IDs and a cursor row "" restarts it at
    page 0.  IDs already in bronze are accepted without validation, so
    landed events stay in silver.
    """
    wh.processed.create(wh.read("processed_event_ids"))
    state = State.of(wh)
    current = state.checkpoints.where(F.col("pipeline_name") == pipeline_name).agg(
        F.coalesce(F.max("run_seq"), F.lit(0)).alias("s"))
    reset_seq = current.select((F.col("s") + 1).alias("run_seq"))
    marks = reset_seq.select(F.lit(pipeline_name).alias("pipeline_name"), "run_seq",
                             F.lit(now).cast("timestamp").alias("reset_at"))
    # A repeated call finds the mark of the first one, so it never masks what the run stored.
    marks = wh.staged(f"{run_id}-reset", [("marks", lambda done: marks)])["marks"]
    wh.append("processed_id_resets", marks, key=["pipeline_name", "run_seq"])
    cursor = marks.select("pipeline_name", F.lit("").alias("cursor"), F.col("reset_at").alias("updated_at"), "run_seq")
    wh.append("pipeline_checkpoints", cursor, key=["pipeline_name", "run_seq"])
    state = State.of(wh)

    def only(df: DataFrame) -> DataFrame:
        return df.where(F.col("pipeline_name") == pipeline_name)

    scoped = State(only(state.pages), only(state.feed), only(state.checkpoints), only(state.processed),
                   state.bronze, state.quarantine, state.runs, only(state.resets))
    staged = stage_run(wh, run_id, scoped, now, trusted_ids=state.bronze.select("event_id"))
    commit_run(wh, run_id, staged, now, quarantine=True)
    return staged["summary"].select(*SUMMARY_COLUMNS)
