"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Each unit vector is rotated by one random orthogonal matrix and reduced to
the signs of its components, packed into 64-bit words, and one scalar: how
well the signs match the vector.  Inner products with a query follow from
population counts of the packed bits, and the scalar gives an error bound.
In every block only vectors whose upper bound reaches the k-th best lower
bound are compared on their original components.

The query set is compared with all vectors, block against block.  Vectors
spread evenly over the sphere give clusters that exclude nothing, so no part
of the index is skipped and recall depends on the error bound alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.work import stored

VECTOR_BLOCK, QUERY_BLOCK = 16384, 1024
QUERY_BITS = 8  # a query's rotated components are rounded to this many bits
DEVIATIONS = 3.5  # width of the error bound


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, padded with zeros to whole words and rotated."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.pad(unit, ((0, 0), (0, -vectors.shape[1] % 64)))
    return unit @ rotation(unit.shape[1])


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs, and the inner product of each unit vector with its own sign vector."""
    turned = _rotated(vectors)
    match = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1).view(np.uint64), match


def estimate(queries: np.ndarray, codes: np.ndarray, match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of all queries with all codes, and the error bound of each code."""
    turned = _rotated(queries)
    size = turned.shape[1]
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-12) / (2**QUERY_BITS - 1)
    levels = np.rint((turned - low) / step).astype(np.int64)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    total = np.zeros((len(queries), len(codes)), np.int32)
    for bit in range(QUERY_BITS):
        plane = np.packbits((levels >> bit & 1).astype(bool), axis=1).view(np.uint64)
        for word in range(size // 64):
            total += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int32) << bit
    positive = low * ones + step * total  # sum of the components where the code has a one
    signed = (2 * positive - turned.sum(axis=1, keepdims=True)) / np.sqrt(size)
    bound = DEVIATIONS * np.sqrt(np.maximum(1 / match**2 - 1, 0) / (size - 1)) + step.max() * np.sqrt(size) / 2
    return signed / match, bound


def _usable(vectors: pd.Series) -> np.ndarray:
    """Vectors without null or non-finite components that have a direction."""
    good = lambda v: v is not None and len(v) > 0 and np.isfinite(x := np.array(v, float)).all() and x.any()
    return np.array([good(v) for v in vectors], bool)


def _encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame = frame[_usable(frame["vector"])]
        if len(frame):
            codes, match = one_bit_codes(np.array(frame["vector"].tolist(), float))
            yield frame.assign(code=list(codes.view(np.int64)), match=match)


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, vectors = rows["vec_id"].to_numpy(), np.array(rows["vector"].tolist(), float)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            codes, match = np.array(rows["code"].tolist(), np.int64).view(np.uint64), rows["match"].to_numpy()
            asked = np.array(queries["vector"].tolist(), float)
            for at in range(0, len(asked), 64):
                close, bound = estimate(asked[at : at + 64], codes, match)
                for i, (own, vector) in enumerate(zip(queries["vec_id"].iloc[at : at + 64], asked[at : at + 64])):
                    others = ids != own
                    least = np.where(others, close[i] - bound, -np.inf)
                    limit = np.partition(least, -k)[-k] if len(least) > k else -np.inf
                    picked = np.flatnonzero(others & (close[i] + bound >= limit))
                    score = (vectors[picked] * vector).sum(axis=1) / (lengths[picked] * np.sqrt((vector * vector).sum()))
                    best = np.lexsort((ids[picked], -score))[:k]
                    found.append(pd.DataFrame({"query_id": own, "vec_id": ids[picked[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other rows of every row where ``is_query`` holds.

    ``vectors`` has ``vec_id, embedding``, all embeddings of one length.  ``score`` is the cosine of the
    original vectors in double precision; ties go to the smaller id.  Rows without an id, and vectors that
    are null, zero or hold null or non-finite components, take no part.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    ).where("vec_id is not null")
    indexed = stored(rows.mapInPandas(_encode, "vec_id long, vector array<double>, asked boolean, code array<long>, match double"), "codes")
    size = indexed.agg(F.count("*").alias("rows"), F.count_if("asked").alias("queries")).first()
    blocks, asked = (-(-max(n, 1) // block) for n, block in ((size.rows, VECTOR_BLOCK), (size.queries, QUERY_BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = indexed.where("asked").select("vec_id", "vector", own(asked).alias("q"), every(blocks).alias("b"))
    right = indexed.select("vec_id", "vector", "code", "match", own(blocks).alias("b"), every(asked).alias("q"))
    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInPandas(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
