"""Byte-pair encoding and decoding of whole texts, exact however long a text runs on.

A text is encoded in one go unless it holds a run that the pre-tokenizer
may leave unsplit for thousands of characters.  Such runs are cut into
pieces that Spark encodes in parallel, and the pieces are joined pairwise as
a tree.  At each join the last tokens of the left side and the first of the
right side are encoded again as one window, which grows until its outermost
tokens agree with both sides.

That is exact: a token sequence is the encoding of its bytes if each pair of
neighbours is, and after agreement every pair lies in a side or in the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.codec import PATTERN, Codec, codec, tokenizer_text

PIECE = 4096  # characters of an unsplit run that are encoded at once
RESULT = "doc_id long, n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string"


def _result(doc_ids: pa.Array, encoded: list[np.ndarray], coder: Codec) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, encoded)])
    flat = np.concatenate([np.zeros(0, np.uint32), *encoded]).astype("<u4")
    sums = [hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(offsets, offsets[1:])]
    texts = [hashlib.sha256(coder.decode(ids.tolist())).hexdigest() for ids in encoded]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.view(np.int32)))
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(offsets), pa.int64()), lists, pa.array(sums, pa.string()), pa.array(texts, pa.string())],
        ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
    )


def _encode_whole(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield _result(part["doc_id"], [coder.encode(t or "") for t in part["text"].to_pylist()], coder)

    return run


def pieces(text: str, specials: list[str], size: int) -> list[tuple[int, bool, str]]:
    """``(part, unsplit, piece)`` in text order: stretches to encode as they are, and pieces of long unsplit runs.

    The pre-tokenizer splits white space by what comes after it, so its last match before a long run is a part of its own.
    """
    out, part, begin = [], 0, 0
    marks = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
    bounds = [0, *(x for m in marks.finditer(text) for x in m.span()), len(text)]
    for a, b in zip(bounds, bounds[1:]):
        if marks.fullmatch(text, a, b):
            continue
        before = a
        for m in regex.finditer(PATTERN, text[a:b]):
            start, end = a + m.start(), a + m.end()
            if end - start > size:
                before = max(before, begin)
                out += [(part, False, text[begin:before]), (part + 1, True, text[before:start])]
                out += [(part + 2, True, text[i : min(i + size, end)]) for i in range(start, end, size)]
                part, begin = part + 3, end
            before = start
    return [*out, (part, False, text[begin:])]


def _split(tokenizer: str, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        specials = list(codec(tokenizer).specials)
        for frame in frames:
            for key, text in zip(frame["key"], frame["text"]):
                found = pd.DataFrame(pieces(text, specials, size), columns=["part", "unsplit", "piece"])
                yield found.assign(key=key, at=range(len(found)))[["key", "at", "part", "unsplit", "piece"]]

    return run


def _encode_pieces(tokenizer: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(tokenizer)
        for frame in frames:
            ids = [coder.encode_run(p.encode()) if u else coder.encode(p).tolist() for u, p in zip(frame["unsplit"], frame["piece"])]
            yield frame[["key", "at", "part"]].assign(ids=ids)

    return run


def join(left: list[int], right: list[int], coder: Codec) -> list[int]:
    """The encoding of two neighbouring pieces of one run from the encodings of each."""
    if not left or not right:
        return left + right
    width = 2
    while True:
        a, b = left[-width:], right[:width]
        window = coder.encode_run(coder.decode(a + b))
        agrees_left = len(a) == len(left) or window[0] == a[0]
        agrees_right = len(b) == len(right) or window[-1] == b[-1]
        if agrees_left and agrees_right:
            return left[: len(left) - len(a)] + window + right[len(b) :]
        width *= 2


def join_all(parts: list[list[int]], coder: Codec) -> list[int]:
    """Join neighbours pairwise until one encoding is left."""
    while len(parts) > 1:
        parts = [join(parts[i], parts[i + 1], coder) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0] if parts else []


def may_run_on(text: Column, size: int) -> Column:
    """Whether the pre-tokenizer may leave more than ``size`` characters of a text in one piece."""
    return F.coalesce(text.rlike(rf"\S{{{size}}}|\s{{{size}}}"), F.lit(False))


def encode_pieces(text: str, coder: Codec, size: int = PIECE) -> list[int]:
    """Token ids of one text by way of its pieces, however long it runs on."""
    ids: list[int] = []
    for _, (*part,) in groupby(pieces(text, list(coder.specials), size), key=lambda piece: piece[0]):
        ids += join_all([coder.encode_run(p.encode()) if unsplit else coder.encode(p).tolist() for _, unsplit, p in part], coder)
    return ids


def _join_texts(tokenizer: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        coder = codec(tokenizer)
        rows = rows.sort_values("at")
        ids = [i for _, part in rows.groupby("part") for i in join_all([list(x) for x in part["ids"]], coder)]
        result = _result(pa.array([None], pa.int64()), [np.array(ids, np.uint32)], coder).to_pandas()
        return result.drop(columns="doc_id").assign(key=rows["key"].iloc[0])

    return run


def encode(docs: DataFrame, tokenizer: str | None = None, piece: int = PIECE) -> DataFrame:
    """Token ids of every text of ``docs`` (``doc_id, text``), one row per input row.

    ``ids`` holds the tokens, ``ids_sha256`` the hash of them as little-endian 32-bit integers, and
    ``decoded_sha256`` the hash of the text decoded from them.  Special tokens written out in a text are
    encoded as such; none is added.  A null text counts as empty.  ``tokenizer`` is the path of a
    byte-level BPE file.
    """
    spec = tokenizer_text(tokenizer)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs_on = may_run_on(F.col("text"), piece)
    whole = texts.where(~runs_on).mapInArrow(_encode_whole(spec), RESULT)

    long = texts.where(runs_on).withColumn("key", F.sha2("text", 256))
    cut = long.dropDuplicates(["key"]).select("key", "text").mapInPandas(
        _split(spec, piece), "key string, at int, part int, unsplit boolean, piece string"
    )
    encoded = cut.repartition("key", "at").mapInPandas(_encode_pieces(spec), "key string, at int, part int, ids array<int>")
    columns = RESULT.replace("doc_id long, ", "") + ", key string"
    joined = encoded.groupBy("key").applyInPandas(_join_texts(spec), columns)
    return whole.unionByName(long.select("doc_id", "key").join(joined, "key").drop("key"))


def _decode(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(tokenizer)
        for batch in batches:
            texts = [coder.decode(ids or []).decode(errors="replace") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return run


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    ids = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
    return ids.mapInArrow(_decode(tokenizer_text(tokenizer)), "doc_id long, text string")
