"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, folder)`` and works on all documents the one
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.bpe import encode
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.repeated_spans import without_repeats
from tidemark.llm.row_keys import with_row_keys
from tidemark.llm.source_mix import mix
from tidemark.llm.toxicity import toxicity_scores
from tidemark.llm.work import stored


def _by_key(rows: DataFrame) -> DataFrame:
    """What the operators read of keyed rows, with the key as the id."""
    return rows.select(F.col("row_key").alias("doc_id"), "doc.text", "doc.source")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    rows = with_row_keys(docs)
    scored = toxicity_scores(rows.select("row_key", "doc.doc_id", "doc.text"), labels, others=("row_key",))
    return rows.join(scored.where("predicted = 1").select("row_key"), "row_key", "left_anti").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = with_row_keys(docs)
    kept = near_duplicate_groups(_by_key(rows)).where("kept").select(F.col("doc_id").alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 50 words or more that an earlier document has."""
    rows = with_row_keys(docs)
    cut = without_repeats(_by_key(rows)).select(F.col("doc_id").alias("row_key"), "kept_text")
    text = F.col("doc").withField("text", F.col("kept_text")).withField("n_chars", F.length("kept_text").cast("long"))
    return rows.join(cut, "row_key").select(text.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's share asks for."""
    rows = with_row_keys(docs)
    taken = mix(_by_key(rows)).where("copies > 0").select(F.col("doc_id").alias("row_key"), "copies")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return rows.join(taken, "row_key").select("doc", copies).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, with hashes that prove the round trip."""
    return encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
