"""Bounded samples of labelled documents, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def label_sample(labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``doc_id, label`` of at most ``most`` labelled documents per class outside the held-out fold, chosen by a hash of the id."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
    pick = lambda value: (
        known.where(F.col(label) == value).select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(value).alias("label"))
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    return pick(0).union(pick(1))
