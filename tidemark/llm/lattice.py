"""Likelihood of texts under a subword vocabulary, summed over all segmentations.

A word can be cut into vocabulary pieces in many ways.  Its probability is
the sum over all of them of the product of the pieces' probabilities: the
words' lattice is walked forward once, in log space.  Pieces never span
words, so a text's probability is the product of its words' and of the end
of a text.

The vocabulary file ranks its pieces but gives no probabilities.  A piece's
weight is how often the vocabulary's own segmentation uses it in all training
words; pieces never used keep a small one.  Every distinct word is scored once.  Words so common that only a
bounded number of them can exist are looked up in a table that every task
has; the rest are joined.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.labels import fold
from tidemark.llm.words import Words, chunks, mix, span_hashes
from tidemark.llm.work import stored

START = "▁"  # marks a word's start in the vocabulary
MOST_COMMON = 50_000  # at most so many words can each hold this fraction of all words
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def model_bytes(path: str | None = None) -> bytes:
    """The vocabulary file; the default is the piece vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Hashes of the pieces' characters in order, their ids, the ids of the 256 byte pieces, and the longest piece."""
    sp = _processor(model)
    ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)) and START not in sp.id_to_piece(i)[1:]]
    points, ends = _points([sp.id_to_piece(i) for i in ids])
    hashes = span_hashes(points, np.append(0, ends[:-1]), ends)
    order = np.argsort(hashes)
    return hashes[order], np.array(ids)[order], np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]), int(np.diff(ends, prepend=0).max())


def _points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, made odd and spread, and each word's end."""
    text = "".join(words).encode("utf-32-le", "surrogatepass")
    return mix(np.frombuffer(text, np.uint32).astype(np.uint64) + np.uint64(1)) | np.uint64(1), np.cumsum([len(w) for w in words])


def word_log_probabilities(words: list[str], weights: np.ndarray, model: bytes) -> np.ndarray:
    """Natural log of each word's probability over all segmentations; ``weights`` holds the pieces' log probabilities.

    A character without a piece is written in byte pieces.
    """
    known, ids, byte_ids, longest = _pieces(model)
    marked = [START + w for w in words]
    points, ends = _points(marked)
    sizes = np.array([len(w) for w in marked], int)
    result = np.empty(len(words))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for part in np.array_split(rows, -(-len(rows) * size // 200_000)):
            at = ends[part][:, None] - size + np.arange(size)
            reach = np.full((len(part), size + 1), -np.inf)
            reach[:, 0] = 0
            edges = []  # by length, log probability of the piece that starts at each place
            for length in range(1, min(size, longest) + 1):
                first = at[:, : size - length + 1]
                hashes = span_hashes(points, first.ravel(), first.ravel() + length)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                edges.append(np.where(known[place] == hashes, weights[ids[place]], -np.inf).reshape(first.shape))
            for i, j in zip(*np.nonzero(np.isneginf(edges[0]))):
                edges[0][i, j] = weights[byte_ids[list(marked[part[i]][j].encode("utf-8", "replace"))]].sum()
            for end in range(1, size + 1):
                ways = np.stack([reach[:, end - n] + edges[n - 1][:, end - n] for n in range(1, min(end, longest) + 1)])
                top = ways.max(axis=0)
                reach[:, end] = top + np.log(np.exp(ways - top).sum(axis=0))
            result[part] = reach[:, size]
    return result


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each chunk with their counts in training texts and in all texts."""
    for batch in chunks(batches):
        w = Words(batch["text"])
        hashes, first, place, n = np.unique(w.hashes(fold_case=True), return_index=True, return_inverse=True, return_counts=True)
        teaches = np.repeat(batch["teaches"].to_numpy(zero_copy_only=False), w.counts)
        seen = np.bincount(place, weights=teaches, minlength=len(hashes)).astype(np.int64)
        data = _FOLD[w.data].tobytes()
        text = [data[a:b] for a, b in zip(w.starts[first].tolist(), w.ends[first].tolist())]
        columns = [pa.array(hashes.view(np.int64)), pa.array(text, pa.binary()).cast(pa.string()), pa.array(seen), pa.array(n, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["word", "text", "seen", "n"])


def _piece_counts(model: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sp = _processor(model)
        total = np.zeros(sp.get_piece_size())
        for frame in frames:
            found = sp.encode(frame["text"].tolist(), num_threads=1)
            sizes = [len(f) for f in found]
            total += np.bincount(np.concatenate([np.zeros(0, int), *found]).astype(int), np.repeat(frame["seen"].to_numpy(float), sizes), len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"piece": at, "n": total[at]})

    return run


def _score_words(model: bytes, weights: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            score = word_log_probabilities(frame["text"].tolist(), weights, model) / np.log(10)
            yield frame[["word", "seen", "n"]].assign(score=score)

    return run


def _text_parts(common: pd.DataFrame) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text one row with the sums over its common words, and a row for each other word."""
    known, values = common["word"].to_numpy().view(np.uint64), common[["base", "score", "known"]].to_numpy(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            w = Words(batch["text"])
            hashes, row = w.hashes(fold_case=True), np.repeat(np.arange(batch.num_rows), w.counts)
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            found = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            sums = [np.bincount(row[found], values[place[found], i], batch.num_rows) for i in range(3)]
            ids = batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            key = mix(mix(ids) + span_hashes(hashes, w.first[:-1], w.first[1:])).view(np.int64)
            rare, rare_row = hashes[~found], row[~found]
            order = np.lexsort((rare, rare_row))
            rare, rare_row = rare[order], rare_row[order]
            new = np.flatnonzero(np.append(True, (np.diff(rare_row) != 0) | (np.diff(rare.view(np.int64)) != 0))[: len(rare)])
            n = np.diff(np.append(new, len(rare)))
            empty = lambda kind: pa.nulls(len(new), kind)
            whole = [batch["doc_id"], pa.array(key), pa.nulls(batch.num_rows, pa.int64()), pa.array(w.counts, pa.int64()), *map(pa.array, sums)]
            parts = [empty(pa.int64()), pa.array(key[rare_row[new]]), pa.array(rare[new].view(np.int64)), pa.array(n, pa.int64()), *[empty(pa.float64())] * 3]
            for columns in (whole, parts):
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "word", "n", "base", "score", "known"])

    return run


def likelihoods(docs: DataFrame, model: str | None = None, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Log10 likelihood of each row of ``docs`` (``doc_id, text``) under the lattice and under plain word counts.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  A text's tokens are
    its words, with A-Z in lower case, and one end.  Texts of the held-out fold teach neither model.  A null
    text is empty: its only token is the end.
    """
    spec = model_bytes(model)
    outside = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~outside).alias("teaches"))
    found = texts.mapInArrow(_chunk_words, "word long, text string, seen long, n long")
    words = stored(found.groupBy("word").agg(F.min("text").alias("text"), F.sum("seen").alias("seen"), F.sum("n").alias("n")), "words")

    ends = texts.agg(F.count_if("teaches")).first()[0]
    total = words.agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("tokens"), F.count_if(F.col("seen") > 0).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("all")).first()
    tokens, distinct = total.tokens + ends, total.words + (ends > 0)
    base = lambda count: F.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))

    counted = words.where("seen > 0").mapInPandas(_piece_counts(spec), "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    pieces = np.full(_processor(spec).get_piece_size() + 1, 0.1)  # the last one is the end of a text
    pieces[counted["piece"]] += counted["n"]
    pieces[-1] += ends
    weights = np.log(pieces / pieces.sum())

    scored = words.mapInPandas(_score_words(spec, weights), "word long, seen long, n long, score double")
    scored = stored(scored.select("word", "n", base(F.col("seen")).alias("base"), "score", (F.col("seen") > 0).cast("double").alias("known")), "word-scores")
    common = scored.where(F.col("n") * MOST_COMMON >= total.all).drop("n").toPandas().sort_values("word", key=lambda w: w.astype("uint64"))

    parts = stored(texts.select("doc_id", "text").mapInArrow(
        _text_parts(common), "doc_id long, key long, word long, n long, base double, score double, known double"
    ), "text-parts")
    times = lambda name: (F.col("n") * F.col(name)).alias(name)
    rare = parts.where("word is not null").select("key", "word", "n").join(scored.drop("n"), "word")
    rare = rare.select("key", F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("tokens"), times("base"), times("score"), times("known"), F.lit(0).alias("rows"))
    whole = parts.where("word is null").select("key", "doc_id", F.col("n").alias("tokens"), "base", "score", "known", F.lit(1).alias("rows"))
    sums = whole.union(rare).groupBy("key").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("tokens", "base", "score", "known", "rows")])

    end = {"base": float(np.log10((ends + 0.5) / (tokens + 0.5 * (distinct + 1)))), "score": float(weights[-1] / np.log(10)), "known": float(ends > 0)}
    each = lambda name: F.col(name) / F.col("rows") + end.get(name, 1)  # rows that repeat a text share its key
    return sums.select(
        "doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        each("tokens").cast("long").alias("n_tokens"), F.round(each("known")).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        each("base").alias("base_score"), each("score").alias("score"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy"),
    ).drop("copy")
