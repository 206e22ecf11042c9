"""Exact deduplication of a growing table of documents, with state that outlives every run.

Two streams follow the table.  The first logs, per document, its id, where
its text lies (file and row) and a digest of the normalised text.  The
second keeps one state entry per digest in Spark's disk-backed state store:
the copy with the smallest id, its place and the number of copies.  Entries
never expire, so a copy is recognised however late it arrives.  A rerun with
the same work folder reads only files that are new.

A digest match is a claim, not a proof: the texts behind every repeated
digest are compared byte by byte, and texts that differ are grouped by
their own bytes.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.work import stored
from tidemark.session import new_work_folder
from tidemark.streaming.jobs import read_stream

BROADCAST_DIGESTS = 1_000_000  # repeated digests sent to every executor, 32 MB at most; beyond that texts are shuffled

# State lives in RocksDB; a task's store leaves its executor once the task has committed it to the work folder.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_DOCS = "doc_id long, text string"
_LOG = "doc_id long, file string, row long, sha binary"
_GROUP = "digest binary, first struct<unnamed: boolean, doc_id: long, file: string, row: long>, n long, batch long"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _sha(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _first() -> Column:
    """What orders the copies of a text: a missing id comes last, equal ids go by place."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "file", "row")


def _follow(spark: SparkSession, path: str, folder: str, digest: Column, max_files: int | None) -> None:
    """Log the documents that are new since the last call, and count them into the state."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    docs = read_stream(spark, path, _DOCS, max_files).select("doc_id", *place, _sha(normalised(F.col("text"))).alias("sha"))
    log = docs.writeStream.option("checkpointLocation", f"{folder}/log-progress").trigger(availableNow=True)
    log.start(f"{folder}/log").awaitTermination()

    def write(groups: DataFrame, batch: int) -> None:
        # A batch replayed after a stop writes the same rows once more, which changes no result.
        groups.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{folder}/groups")

    groups = spark.readStream.schema(_LOG).parquet(f"{folder}/log").groupBy(digest.alias("digest"))
    counted = groups.agg(F.min(_first()).alias("first"), F.count("*").alias("n"))
    with _state_on_disk(spark):
        state = counted.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state")
        state.foreachBatch(write).trigger(availableNow=True).start().awaitTermination()


def _differing(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Digests whose texts are not all the same, from ``digest, text`` rows."""
    if repeated.count() <= BROADCAST_DIGESTS:
        texts = texts.join(F.broadcast(repeated), "digest", "left_semi")
    # Copies shrink to one row per task before the shuffle, so a text copied very often is no hot key.
    compared = texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return compared.where("low <> high").select("digest")


def exact_duplicates(spark: SparkSession, path: str, folder: str | None = None, digest_bytes: int = 16, max_files: int | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of the Parquet table at ``path``.

    Texts are equal when they are identical after replacing each run of white space by one space; a null text
    counts as empty.  Of equal texts the row with the smallest ``doc_id`` stays; rows without an id come last, and
    of rows that share an id the first in the table stays.  Other columns are ignored.

    ``folder`` keeps log and state between runs; without it each call starts anew.  The table may only grow by
    files between runs.  ``digest_bytes`` is the part of the SHA-256 that the state keeps, ``max_files`` the number
    of files that one micro-batch takes.
    """
    folder = folder or new_work_folder(spark, "exact-dedup")
    digest = F.substring("sha", 1, digest_bytes)
    _follow(spark, path, folder, digest, max_files)

    versions = spark.read.schema(_GROUP).parquet(f"{folder}/groups").groupBy("digest")
    groups = stored(versions.agg(F.max_by(F.struct("first", "n"), "batch").alias("now")).select("digest", "now.*"), "groups")
    docs = spark.read.schema(_DOCS).parquet(path)
    texts = docs.select("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), normalised(F.col("text")).alias("text"))
    texts = texts.withColumn("sha", _sha(F.col("text"))).withColumn("digest", digest)
    differing = stored(_differing(texts.select("digest", "text"), groups.where("n > 1").select("digest")), "differing")

    log = spark.read.schema(_LOG).parquet(f"{folder}/log").withColumn("digest", digest)
    found = log.join(groups, "digest")
    if not differing.isEmpty():
        apart = stored(texts.join(differing, "digest", "left_semi"), "apart")
        own = apart.groupBy("text").agg(F.min(_first()).alias("first"), F.count("*").alias("n"))
        found = found.join(differing, "digest", "left_anti").unionByName(apart.join(own, "text").drop("text"))
    kept = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    return found.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"), kept.alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
