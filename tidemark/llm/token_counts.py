"""Tokens per section of a text, from one encoding of the whole text.

Encoding sections one by one would count tokens that the whole text does not
have.  Here each text is encoded once; a token's span in the text follows
from the lengths of the tokens before it, and spans are joined with the
sections' intervals.  A token that crosses a boundary belongs to the section
that holds most of its bytes, the earlier one if they hold the same.

Sections are the lines of a text: each ends with its line feed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.bpe import PIECE, encode_pieces, may_run_on
from tidemark.llm.codec import codec, tokenizer_text


def allocate(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of each token; both lists hold ascending end offsets of spans that tile the text."""
    token_starts = np.concatenate([[0], token_ends]).astype(np.int64)[:-1]
    first = np.searchsorted(section_ends, token_starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    for i in np.flatnonzero(last > first):
        bounds = np.concatenate([[token_starts[i]], section_ends[first[i] : last[i]], [token_ends[i]]])
        first[i] += np.argmax(np.diff(bounds))
    return first


def _count(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, starts, ends = [], [], []
                for text, runs_on in zip(part["text"].to_pylist(), part["runs_on"].to_pylist()):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    end = np.append(np.flatnonzero(data[:-1] == 10) + 1, len(data))
                    ids = encode_pieces(text, coder) if runs_on else coder.encode(text or "")
                    section = allocate(np.cumsum(coder.lengths[ids]), end)
                    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
                    counts.append(np.bincount(section, minlength=len(end)))
                    ends.append(before[end])
                    starts.append(np.concatenate([[0], before[end[:-1]]]))
                sizes = np.array([len(c) for c in counts])
                columns = [np.concatenate([np.arange(n) for n in sizes]), *map(np.concatenate, (starts, ends, counts))]
                rows = pa.array(np.repeat(np.arange(part.num_rows), sizes))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(rows), *(pa.array(c, pa.int64()) for c in columns)],
                    ["doc_id", "section", "start", "stop", "n_tokens"],
                )

    return run


def section_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, section, start, stop, n_tokens`` for every line of every text of ``docs`` (``doc_id, text``).

    ``start`` and ``stop`` count characters.  The counts of a text add up to the tokens of the whole text.
    An empty or null text has one empty section without tokens.  Each row is counted on its own, so rows without an
    id, with the id of another row or repeated ones each have their sections.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", may_run_on(F.col("text"), PIECE).alias("runs_on"))
    return texts.mapInArrow(_count(tokenizer_text(tokenizer)), "doc_id long, section long, start long, stop long, n_tokens long")
