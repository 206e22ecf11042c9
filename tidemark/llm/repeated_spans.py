"""Long word sequences that repeat across documents, found on a de Bruijn graph.

Every window of ``window`` consecutive words that also starts in a document
with a smaller id is a repeat; the words it covers can be removed.

The graph's edges are word k-mers.  Storing each k-mer of the corpus would
cost more than the texts, so a window is represented by its least k-mer (by
hash), which any copy of the window shares.  Neighbouring windows with the
same least k-mer form a path, and the whole path has one hash:

* a k-mer that always lies in the same path does not branch.  Its path is
  one row however many documents hold it, and every document but the first
  has a repeat there;
* where a k-mer lies in several paths, copies begin, end or differ.  Only
  there, and only in the first document of each path, the single windows are
  compared.

Source coordinates (document, first and last word) travel with the paths and
give the exact words to remove.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.words import Words, chunks, mix, span_hashes
from tidemark.llm.work import stored

KMER = 8
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost least value of every ``width`` neighbours, by doubling."""
    least, at, span = values, np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        at = np.where(right, at[step:], at[:-step])
        span += step
    return at


class Paths:
    """The paths of several texts; ``size`` windows make up each, and all windows begin at the words ``starts``."""

    def __init__(self, texts: pa.Array, window: int):
        k = min(KMER, window)
        words = Words(texts)
        self.starts, row = words.windows(window)
        self.hashes = words.hashes()
        first = np.arange(len(self.hashes) - k + 1)
        kmers = span_hashes(self.hashes, first, first + k)
        least = sliding_argmin(kmers, window - k + 1)[self.starts]
        heads = np.flatnonzero(np.diff(least, prepend=-1))
        self.size = np.diff(heads, append=len(least))
        self.text, self.kmer, start = row[heads], kmers[least[heads]], self.starts[heads]
        self.base = words.first[self.text]  # first word of the path's text
        self.start, self.stop = start - self.base, start - self.base + self.size - 1 + window
        self.path = span_hashes(self.hashes, start, self.stop + self.base)


def _paths(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            p = Paths(batch["text"], window)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(p.text)), pa.array(p.kmer.view(np.int64)), pa.array(p.path.view(np.int64)),
                    pa.array(p.start, pa.int32()), pa.array(p.stop, pa.int32()),
                ],
                ["doc_id", "kmer", "path", "start", "stop"],
            )

    return run


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window of those paths of a text that its list ``opened`` names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            p, opened = Paths(batch["text"], window), batch["opened"]
            of = np.repeat(np.arange(len(opened), dtype=np.uint64), pc.list_value_length(opened).to_numpy())
            named = opened.flatten().to_numpy().view(np.uint64) + mix(of)
            chosen = np.repeat(np.isin(p.path + mix(p.text.astype(np.uint64)), named), p.size)
            text, kmer, base = (np.repeat(x, p.size)[chosen] for x in (p.text, p.kmer, p.base))
            start = p.starts[chosen]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(text)), pa.array(kmer.view(np.int64)),
                    pa.array(span_hashes(p.hashes, start, start + window).view(np.int64)), pa.array(start - base, pa.int32()),
                ],
                ["doc_id", "kmer", "hash", "start"],
            )

    return run


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, spans``: the word ranges ``[start, stop)`` that repeat an earlier document, for documents that have any.

    Ranges of one document may overlap.  Repeats inside one document, also between rows that share an
    id, don't count; a row with a null id neither repeats others nor is repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = stored(texts.mapInArrow(_paths(window), "doc_id long, kmer long, path long, start int, stop int"), "paths")

    # One row per path: its first document and whether others have it.
    paths = stored(found.groupBy("kmer", "path").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "path-firsts")
    shared = paths.where("first < last").select("path", "kmer", "first")
    whole = found.join(shared, ["kmer", "path"]).where("doc_id > first").select("doc_id", "start", "stop")

    # Where a k-mer branches, compare windows between the first documents of its paths.  Their hashes are
    # taken from the texts again: full ones of all windows would need more room than the texts.
    branching = paths.groupBy("kmer").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("first").alias("b")).where("n > 1 and a < b")
    branching = stored(branching.select("kmer"), "branching")  # read from a table, a common phrase's paths can be split over tasks
    opened = paths.join(branching, "kmer").groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("path").alias("opened"))
    single = stored(
        texts.join(opened.hint("shuffle_hash"), "doc_id").mapInArrow(_windows(window), "doc_id long, kmer long, hash long, start int"), "windows"
    )
    firsts = single.groupBy("kmer", "hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    parts = (
        single.join(stored(firsts.drop("last"), "window-firsts"), ["kmer", "hash"]).where("doc_id > first")
        .select("doc_id", "start", (F.col("start") + window).alias("stop"))
    )
    return whole.union(parts).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        out = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = (text.as_py() or "").encode()
            words = data.split()  # the same six separators
            n, kept = len(words), text.as_py()
            if spans.is_valid:
                keep = np.ones(n + 1, bool)
                for span in spans.as_py():
                    keep[span["start"] : span["stop"]] = False
                starts = [*(m.start() for m in _WORD.finditer(data)), len(data)]
                parts = [data[a:b] for a, b, k in zip(starts, starts[1:], keep.tolist()) if k]
                kept = (data[: starts[0]] + b"".join(parts)).decode()
                words = [w for w, k in zip(words, keep.tolist()) if k]
            out.append((n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest(), kept))
        columns = list(zip(*out))
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
        )


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for each row of ``docs`` (``doc_id, text``).

    Words covered by a repeat of an earlier document are removed, the text around them stays as it is.
    ``kept_sha256`` is of the kept words joined by single spaces.  A null text has no words and stays null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = stored(repeated_spans(docs, window), "spans")
    joined = texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
