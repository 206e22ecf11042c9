"""Corpus jobs as functions of ``(spark, folder)``; ``folder`` holds ``documents.parquet`` and its companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import bpe, exact_dedup, lattice, line_frequency, near_duplicates, repeated_spans, rule_ensemble, source_mix, token_counts, toxicity, vector_search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it survives the rules on repetition and boilerplate lines."""
    return line_frequency.line_frequency_rules(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with hashes of its token ids and of the text decoded from them."""
    return bpe.encode(_table(spark, folder, "documents")).drop("ids")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding per document."""
    return token_counts.section_token_counts(_table(spark, folder, "documents"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words and a similarity of 0.8."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def exact_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_dedup.exact_duplicates(spark, f"{folder.rstrip('/')}/documents.parquet")


def repeats_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat 50 words or more of an earlier one, and a hash of what is left."""
    return repeated_spans.without_repeats(_table(spark, folder, "documents"), window=50).drop("kept_text")


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document, sources weighing 5, 2 and 1 in turn."""
    return source_mix.mix(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings, by cosine, of every embedding whose id is divisible by 50."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, learned from the labelled ones."""
    return rule_ensemble.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic, learned from the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def likelihood_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 likelihood of every document under the subword lattice and under word counts."""
    return lattice.likelihoods(_table(spark, folder, "documents"))
