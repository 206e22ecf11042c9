"""Quality rules from text statistics and from how often lines recur on a host.

Navigation bars, cookie notices and other boilerplate are lines that very
many documents of one host share.  Each normalised line becomes a hash; a
line in more documents of its host than the limits allow is boilerplate, and
a document that loses most of its words with such lines is rejected.

Everything is a DataFrame expression: no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.work import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also inside higher-order functions."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(bare) > 0, F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def repeated_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, from the windows' hashes in text order."""

    def covered(order: Column) -> Column:
        same = lambda i, j: F.get(order, j)["hash"] == F.get(order, i)["hash"]
        twice = F.filter(order, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        step = lambda s: lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(REPEAT_WINDOW)))
        return let(starts, lambda s: F.aggregate(F.transform(s, step(s)), F.lit(0).cast("long"), lambda total, n: total + n))

    order = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(order, covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` for each row; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), word_list(text).alias("words"))
    last = F.size("words") - REPEAT_WINDOW
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(REPEAT_WINDOW)])
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(windows, repeated_words).alias("n_repeat_words"),
    )


def host_lines(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id, host, line, size``: one row per line with a word, in lower case and trimmed; ``line`` is its hash."""
    line = F.explode(F.split(F.lower("text"), "\n")).alias("line")
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(host, F.lit("")).alias("host"), line)
    return lines.select("doc_id", "host", F.btrim("line", F.lit(SPACES)).alias("line")).where("line <> ''").select(
        "doc_id", "host", F.xxhash64("line").alias("line"), F.length("line").alias("size")
    )


def line_frequency_rules(
    docs: DataFrame, host: str = "source", min_docs: int = 10, max_share: float = 0.02, min_left: float = 0.5
) -> DataFrame:
    """Text statistics of each row of ``docs`` (``doc_id, text`` and the ``host`` column) and whether it is kept.

    A line is removed if more than ``min_docs`` documents and more than ``max_share`` of all documents of
    its host have it.  ``base_failed`` marks texts of fewer than 10 words or with over a fifth of their
    words in repeated windows; of the rest, those left with less than ``min_left`` of the characters in
    their lines are not kept.  A null host counts as the empty one; empty and null texts fail the base rules.
    """
    lines = stored(host_lines(docs, host), "host-lines")
    hosts = docs.groupBy(F.coalesce(host, F.lit("")).alias("host")).agg(F.count("*").alias("host_docs"))
    common = lines.groupBy("host", "line").agg(F.count_distinct("doc_id").alias("n_docs")).where(F.col("n_docs") > min_docs)
    frequent = stored(common.join(hosts, "host").where(F.col("n_docs") > max_share * F.col("host_docs")).select("host", "line"), "frequent-lines")
    seen = F.col("seen").isNotNull()
    marked = lines.join(frequent.withColumn("seen", F.lit(True)), ["host", "line"], "left")
    left = marked.groupBy("doc_id").agg((1 - F.sum(F.when(seen, F.col("size")).otherwise(0)) / F.sum("size")).alias("share_left"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        text_statistics(docs).join(left.where("share_left < 1"), "doc_id", "left")
        .withColumns({"share_left": F.coalesce("share_left", F.lit(1.0)), "base_failed": base_failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("share_left") >= min_left))
    )
