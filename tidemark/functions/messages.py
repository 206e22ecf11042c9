"""Bounded ID lists for rule messages and rank columns for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

MESSAGE_ID_CAP = 100


def first_k_joined(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    name: str,
    k: int = MESSAGE_ID_CAP,
    sep: str = ", ",
) -> DataFrame:
    """Join the first ``k`` values per group, in ``order``, into one text.

    ``row_number() <= k`` lets Spark cut each group to ``k`` rows before the
    shuffle (a partial window group limit), so a large group never travels
    whole; only ``k`` values per group are collected.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    top = df.select(*keys, value.alias("_v"), F.row_number().over(w).alias("_rn")).where(F.col("_rn") <= k)
    items = F.array_sort(F.collect_list(F.struct(F.col("_rn"), F.col("_v"))))
    return top.groupBy(*keys).agg(F.array_join(F.transform(items, lambda s: s["_v"]), sep).alias(name))


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank", partition: Sequence[str] = ()) -> DataFrame:
    """Add a dense 1..n rank column by ``order`` (ties must already be broken)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))
