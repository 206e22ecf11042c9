"""Near-duplicate documents by MinHash, banding and odd sketches.

Two documents are linked if the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents form groups.

1. Each text becomes its set of distinct shingle hashes, ``bands * rows``
   MinHash samples of it, and an odd sketch: a bitmap in which every sample
   flips one bit.  The population count of two sketches' XOR estimates how
   many samples differ, hence the similarity.
2. Documents with equal sets are one class; only its smallest id goes on.
3. Classes that share a band are candidates.  Each band's bucket links its
   members to one of them, so a bucket of n members gives n rows, never
   pairs; links whose sketches are clearly apart are dropped.  What stays
   connected is a neighbourhood.
4. Inside a neighbourhood, blocks of bounded size are compared with each
   other on the full sets.  Only confirmed links that join two parts leave
   the task.

A text with fewer words than a shingle is one shingle; a text without words
(or a null one) has an empty set and links with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.components import components
from tidemark.llm.words import Words, chunks, mix, span_hashes
from tidemark.llm.work import stored

BANDS, ROWS = 24, 4
SKETCH_BITS = 256
BLOCK_SHINGLES = 100_000  # shingles in one block of a neighbourhood

_rng = np.random.default_rng(8)
_FACTOR = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def most_differing_bits(similarity: float) -> int:
    """XOR bits expected at this similarity: an odd sketch of ``2k(1 - J)`` differing samples."""
    differing = 2 * BANDS * ROWS * (1 - similarity)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, concatenated, and the offsets of each text's part."""
    words = Words(texts)
    hashes = words.hashes(fold_case=True)
    starts, row = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    values = span_hashes(hashes, starts, starts + size)
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    whole = dict(zip(short.tolist(), span_hashes(hashes, words.first[short], words.first[short + 1])))
    sets = [np.array([whole[i]]) if i in whole else np.unique(values[a:b]) for i, (a, b) in enumerate(zip(first[:-1], first[1:]))]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _lists(values: np.ndarray) -> pa.Array:
    """A matrix of longs as an Arrow array of lists."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(values.ravel().view(np.int64)))


def sketch(sets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes and packed odd sketches of non-empty sets."""
    n, samples = len(offsets) - 1, BANDS * ROWS
    short = (sets >> np.uint64(32)).astype(np.uint32)
    least = np.empty((n, samples), np.uint64)
    for i in range(samples):
        least[:, i] = np.minimum.reduceat(short * _FACTOR[i] + _SHIFT[i], offsets[:-1])
    tagged = mix(least + (np.arange(samples, dtype=np.uint64) << np.uint64(32)))
    bit = (tagged >> np.uint64(20)).astype(np.int64) % SKETCH_BITS + np.arange(n)[:, None] * SKETCH_BITS
    odd = np.bincount(bit.ravel(), minlength=n * SKETCH_BITS).reshape(n, SKETCH_BITS) & 1
    flat, ends = tagged.ravel(), np.arange(n * BANDS) * ROWS
    bands = mix(span_hashes(flat, ends, ends + ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), n)).reshape(n, BANDS)
    return bands, np.packbits(odd.astype(bool), axis=1).view(np.uint64)


def _signatures(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets, offsets = shingle_sets(batch["text"], size)
            counts = np.diff(offsets)
            full = np.flatnonzero(counts)
            keys = np.zeros((len(counts), 2), np.uint64)
            bands, bits = np.zeros((len(counts), BANDS), np.uint64), np.zeros((len(counts), SKETCH_BITS // 64), np.uint64)
            if len(full):
                at = np.append(offsets[full], offsets[-1])
                keys[full, 0] = span_hashes(sets, at[:-1], at[1:])
                keys[full, 1] = np.add.reduceat(mix(sets), at[:-1])
                bands[full], bits[full] = sketch(sets, at)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), _lists(keys), _lists(bands), _lists(bits)],
                ["doc_id", "n_shingles", "key", "bands", "bits"],
            )
    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets, offsets = shingle_sets(batch["text"], size)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "shingles"])
    return run


def _differing_bits(a: str, b: str) -> Column:
    words = range(SKETCH_BITS // 64)
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in words])


def _links(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Confirmed links between the blocks ``left`` and ``right`` of one neighbourhood; a spanning set of them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        ids, block = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        sizes = rows["shingles"].map(len).to_numpy()
        known, flat = np.unique(np.concatenate(rows["shingles"].tolist()), return_inverse=True)
        sets = np.split(flat.astype(np.int32), np.cumsum(sizes)[:-1])
        left, right = (np.flatnonzero(block == rows[side].iloc[0]) for side in ("left", "right"))
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        theirs, first = np.concatenate([sets[j] for j in right]), np.cumsum(sizes[right]) - sizes[right]
        part, own, found = np.arange(len(ids)), np.zeros(len(known), np.uint8), []  # part: what is joined so far
        for i in left:
            apart = part[right] != part[i]
            if apart.any():
                own[sets[i]] = 1
                both = np.add.reduceat(own[theirs], first, dtype=np.int64)
                own[sets[i]] = 0
                for j in right[apart & (100 * both >= percent * (sizes[i] + sizes[right] - both))]:
                    if part[i] != part[j]:
                        part[part == part[j]] = part[i]
                        found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Documents whose sets have ``100 * intersection >= percent * union`` are linked; ``component_id`` is
    the smallest id that links reach, and its document is the one kept.  Rows that repeat an id are one
    document.  A row with a null id takes its text's group and is never kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id long, n_shingles long, key array<long>, bands array<long>, bits array<long>"
    signed = stored(texts.mapInArrow(_signatures(shingle_words), columns), "signatures")
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("key", "n_shingles")
        .agg(F.min(F.struct("doc_id", "bands", "bits")).alias("first")).select("key", "n_shingles", "first.*"),
        "classes",
    )

    # One row per class and band; each bucket links its members to one of them.
    banded = classes.select("doc_id", F.explode("bands").alias("bucket"))
    heads = (
        banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc_id", "bucket"), "doc_id")).alias("head"))
        .where("n > 1").select("bucket", F.col("head.doc_id").alias("head"))
    )
    pairs = stored(banded.join(stored(heads, "heads"), "bucket").where("doc_id <> head").select("doc_id", "head").distinct(), "pairs")
    bits = classes.select("doc_id", "bits")
    close = (
        pairs.join(bits, "doc_id").join(bits.select(F.col("doc_id").alias("head"), F.col("bits").alias("head_bits")), "head")
        .where(_differing_bits("bits", "head_bits") <= most_differing_bits(percent / 200))
        .select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    )
    near = stored(components(close).withColumnRenamed("node", "doc_id"), "neighbourhoods")

    # Blocks of each neighbourhood against each other, on full sets.
    members = near.join(classes.select("doc_id", "n_shingles"), "doc_id")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = stored(
        members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")), "members"
    )
    sets = texts.join(members.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(sets.mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"), "sets")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = (
        members.join(sets, "doc_id").withColumn("other", other)
        .select("component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "doc_id", "shingles")
    )
    links = compared.groupBy("component", "left", "right").applyInPandas(_links(percent), "a long, b long")
    groups = components(links)

    placed = stored(
        classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("key", F.coalesce("component", "doc_id").alias("component_id")),
        "groups",
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(placed, "key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )
