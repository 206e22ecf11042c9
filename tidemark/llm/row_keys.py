"""A number for every row of a table of documents, also where ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.work import stored

_MADE = 2**62  # keys made here start there, so documents with an id of their own come first


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``row_key, doc``: a number for each row, and the row itself as a struct, whatever its columns are called.

    The key is the id of a row that alone has it, otherwise a number made from the row's content.  Equal rows are
    numbered, so each has its own key; the same table always gives the same keys.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("row_key"), F.struct("*").alias("doc"))
    shared = stored(rows.groupBy("row_key").count().where("count > 1 or row_key is null").select("row_key"), "shared-ids")
    if shared.isEmpty():
        return rows
    alone = rows.where("row_key is not null").join(shared, "row_key", "left_anti")
    others = rows.where("row_key is null").unionByName(rows.join(shared, "row_key", "left_semi"))
    fields = [F.col("doc")[name] for name in docs.columns]
    content = F.xxhash64(*fields, *map(F.isnull, fields))  # a null alone leaves a hash as it is
    others = others.withColumn("row_key", content).withColumn("nth", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
    made = F.xxhash64("row_key", "nth").bitwiseAND(F.lit(_MADE - 1)).bitwiseOR(F.lit(_MADE))
    return alone.unionByName(others.select(made.alias("row_key"), "doc"))
