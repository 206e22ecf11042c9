"""Streaming jobs over tables that grow by appended files.

Each job reads its source with the file stream source, keeps durable
progress in a checkpoint folder, and writes every micro-batch through
``foreachBatch`` with keyed appends, so a batch replayed after a restart
adds nothing twice.  Routing never depends on batch boundaries: state from
earlier batches lives in the warehouse tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark import schemas
from tidemark.functions import id_key
from tidemark.functions import payload_has_key, payload_keys, payload_value, utc_day_start, value_decimal, value_is_number
from tidemark.operators.models import SILVER_CAST_ERROR
from tidemark.operators.rules import DEFAULT_NOW
from tidemark.plans.refresh import GOLD
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import arrivals


def _run_available(stream: DataFrame, checkpoint: str, handler) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
         .trigger(availableNow=True).start())
    q.awaitTermination()


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the streams started inside."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder, a glob, or a single table file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        path = path + "*"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


# Dedup ---------------------------------------------------------------------------

DEDUP_TABLE = "stream_distinct_ids"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_dedup(spark: SparkSession, wh: Warehouse, feed_path: str, max_files: int | None = None) -> DataFrame:
    """Emit each event ID once across the whole feed, however late a copy arrives.

    A first stream reduces each micro-batch to one copy per ID (a partial ``min``, so a hot ID is cut down before the
    shuffle).  A second one drops IDs that were emitted before.  It knows them from Spark's state store, on disk,
    and never reads them again.  No watermark: no event is ever dropped for lateness.
    """
    copies, out = wh.location("stream_id_copies"), wh.location(DEDUP_TABLE)
    schema = "event_id string, pipeline_name string, page_no bigint, pos bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy(id_key(F.col("event_id")).alias("event_id")).agg(F.min(F.struct("pipeline_name", "page_no", "pos")).alias("_c"))
        # A repeated batch only writes more copies, which the second stream drops.
        firsts.select("event_id", "_c.*").write.mode("append").parquet(copies)

    _run_available(read_stream(spark, feed_path, schemas.FEED, max_files), f"{wh.root}/_streams/id_copies", handle)
    if not wh.exists(copies):
        return spark.createDataFrame([], schema)
    with _settings(spark, {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB, "spark.sql.streaming.stateStore.unloadOnCommit": "true"}):
        once = spark.readStream.schema(schema).parquet(copies).dropDuplicates(["event_id"])
        query = once.writeStream.option("checkpointLocation", f"{wh.root}/_streams/dedup").trigger(availableNow=True).start(out)
        query.awaitTermination()
    return spark.read.schema(schema).parquet(out)


# Running quarantine counts -------------------------------------------------------

COUNTS_TABLE = "stream_quarantine_counts"


def stream_quarantine_counts(spark: SparkSession, wh: Warehouse, quarantine_path: str,
                             max_files: int | None = None) -> DataFrame:
    """Rows and newest quarantine time per pipeline and rule, kept by a streaming aggregation.

    The aggregation's state lives in the stream checkpoint; each batch's
    updated groups are appended with the batch ID, and the latest update
    per group is the current count.  A batch replayed after a stop appends
    the same figures under the same ID, so it completes a partial write and
    changes nothing otherwise.
    """
    out = wh.location(COUNTS_TABLE)
    counts = read_stream(spark, quarantine_path, schemas.QUARANTINE, max_files).groupBy(
        "pipeline_name", "failed_rule").agg(F.count(F.lit(1)).alias("n"), F.max("quarantined_at").alias("last_quarantined_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    q = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{wh.root}/_streams/quarantine_counts")
         .foreachBatch(handle).trigger(availableNow=True).start())
    q.awaitTermination()
    if not wh.exists(out):
        return spark.createDataFrame([], "pipeline_name string, failed_rule string, n bigint, last_quarantined_at timestamp")
    latest = spark.read.parquet(out).groupBy("pipeline_name", "failed_rule").agg(
        F.max_by(F.struct("n", "last_quarantined_at"), "batch_id").alias("_s"))
    return latest.select("pipeline_name", "failed_rule", "_s.n", "_s.last_quarantined_at")


# Live gold -----------------------------------------------------------------------

def _day_parts(bronze_rows: DataFrame, sign: int) -> DataFrame:
    """Signed per-day contributions of bronze rows that silver would keep (value key present)."""
    kept = bronze_rows.withColumn("_v", payload_value(F.col("payload"))).where("_v is not null")
    num = value_decimal(F.col("payload"), F.col("_v"))

    def signed(c: F.Column) -> F.Column:
        # Negation keeps the decimal type exact; multiplying by -1 would cost scale.
        return -c if sign < 0 else c

    return kept.groupBy(utc_day_start(F.col("occurred_at")).alias("event_date")).agg(
        signed(F.count(F.lit(1))).alias("d_rows"),
        signed(F.count(num)).alias("d_values"),
        signed(F.coalesce(F.sum(num), F.lit(0).cast("decimal(38,9)"))).cast("decimal(38,9)").alias("d_sum"),
        signed(F.count_if(~value_is_number(F.col("payload"), F.col("_v")))).alias("d_bad"),
    )


def gold_from_parts(parts: DataFrame, fail_on_bad: bool = True) -> DataFrame:
    """Gold from the per-day parts: days with rows, sum and mean of values (half up to 13 places).

    With ``fail_on_bad`` a visible value that is not a number fails the
    read, as silver does; published intermediate versions skip the check,
    since a later quarantine row may still hide that value.
    """
    day = parts.groupBy("event_date").agg(
        F.sum("d_rows").alias("n"), F.sum("d_values").alias("m"), F.sum("d_sum").alias("s"), F.sum("d_bad").alias("b"))
    guard = F.when(F.col("b") > 0, F.raise_error(F.lit(SILVER_CAST_ERROR + "a streamed bronze row"))).otherwise(F.lit(True))
    mean = F.col("s").cast("decimal(38,13)") / F.col("m").cast("decimal(19,0)")
    kept = day.where(F.col("n") > 0)
    if fail_on_bad:
        kept = kept.where(guard)
    return kept.select(
        "event_date", F.col("n").cast("long").alias("event_count"),
        F.when(F.col("m") > 0, F.col("s")).cast("decimal(38,9)").alias("total_value"),
        F.when(F.col("m") > 0, mean).cast("decimal(32,13)").alias("avg_value"))


def stream_daily_metrics(spark: SparkSession, wh: Warehouse, bronze_path: str, quarantine_path: str,
                         max_files: int | None = None) -> DataFrame:
    """Keep gold current while bronze and quarantine rows stream in.

    Both tables arrive as one stream, so each micro-batch sees a consistent
    state.  Gold is kept as signed per-day parts: new bronze rows whose ID is
    not hidden add to their day; a newly quarantined ID subtracts every
    bronze row it hides, however old.  Each batch reads the state as it was
    before the batch, so a replayed batch computes the same parts, and every
    write is once per batch key.
    """
    bronze_cols = ["event_id", "occurred_at", "payload", "ingested_at"]
    b = read_stream(spark, bronze_path, schemas.BRONZE, max_files).select(
        F.lit("bronze").alias("_kind"), *bronze_cols, F.lit(None).cast("string").alias("pipeline_name"),
        F.lit(None).cast("string").alias("run_id"))
    q = read_stream(spark, quarantine_path, schemas.QUARANTINE, max_files).select(
        F.lit("quarantine").alias("_kind"), "event_id", F.lit(None).cast("timestamp").alias("occurred_at"),
        F.lit(None).cast("string").alias("payload"), F.lit(None).cast("timestamp").alias("ingested_at"),
        "pipeline_name", "run_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = f"gold-{batch_id:012d}"
        old_bronze = wh.read("raw_events", exclude_batch=key)
        old_hidden = wh.read("quarantine_events", exclude_batch=key).select("event_id").distinct()
        new_b = batch.where(F.col("_kind") == "bronze").select(*bronze_cols)
        new_q = batch.where(F.col("_kind") == "quarantine").select("event_id", "pipeline_name", "run_id")
        newly_hidden = new_q.select("event_id").distinct().join(old_hidden, "event_id", "left_anti")
        hidden_now = old_hidden.unionByName(newly_hidden)
        removed = old_bronze.join(newly_hidden, "event_id", "left_semi")
        added = new_b.join(hidden_now, "event_id", "left_anti")
        parts = _day_parts(added, 1).unionByName(_day_parts(removed, -1))
        wh.append_batch("gold_day_parts", parts, key)
        wh.append_batch("quarantine_events", new_q, key)
        wh.append_batch("raw_events", new_b, key)
        wh.publish(GOLD, gold_from_parts(wh.read("gold_day_parts"), fail_on_bad=False), writer=key)

    _run_available(b.unionByName(q), f"{wh.root}/_streams/gold", handle)
    return gold_from_parts(wh.read("gold_day_parts"))


# Streaming ingestion -------------------------------------------------------------

def stream_ingest(spark: SparkSession, wh: Warehouse, pages_path: str, feed_path: str, now: datetime = DEFAULT_NOW,
                  max_files: int | None = None) -> DataFrame:
    """Restartable ingestion of newly arrived pages and events, committing state per micro-batch.

    Both tables are streamed.  A page is read once its row, its events and every earlier page have arrived.
    """
    wh.processed.create(wh.read("processed_event_ids"))
    arrivals.finish_stopped_run(wh, now)
    pages = read_stream(spark, pages_path, schemas.PAGES, max_files).withColumn("is_page", F.lit(True))
    rows = read_stream(spark, feed_path, schemas.FEED, max_files).withColumn("is_page", F.lit(False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals.read_arrivals(wh, f"{arrivals.PREFIX}{batch_id:012d}", now, batch.where("is_page").select(*schemas.PAGES.fieldNames()),
                               batch.where("not is_page").select(*schemas.FEED.fieldNames()))

    _run_available(pages.unionByName(rows, allowMissingColumns=True), f"{wh.root}/_streams/ingest", handle)
    arrivals.read_pages_without_events(wh, now)
    return arrivals.ingested(wh)
