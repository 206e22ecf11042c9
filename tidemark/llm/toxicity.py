"""Toxicity of texts by a bidirectional gated recurrent network with attention.

A text is read as words (runs of letters and digits, in lower case).  Each
word enters the network as a learned embedding of the word itself, if it
tells the labels of the training texts apart, and the mean embedding of its
characters.  Two gated
recurrent layers read a window of words in both directions, attention pools
their states, and a logistic unit scores the window.  Windows overlap by
a quarter and cover the whole text; its score is that of its worst window,
calibrated on whole training texts.

The network is trained in numpy on a bounded labelled sample: on any window
of texts with label 0, and on the most suspicious window of those with label
1, as the rest of such a text is often harmless.  It is small, so every task
gets a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.labels import fold, label_sample
from tidemark.llm.words import Words, chunks

WINDOW, STRIDE = 32, 24
WORD_SIZE, CHAR_SIZE, STATE = 6, 4, 8
MOST_LABELS = 1500  # labelled documents per class used for training
LEAST_TEXTS = 4  # training texts that must have a word for it to get an embedding
STEPS, BATCH, RATE = 300, 256, 0.02

_code = np.arange(256)
_lower = np.where((_code >= 65) & (_code <= 90), _code + 32, _code)
_BETWEEN = ~(((_lower >= 97) & (_lower <= 122)) | ((_code >= 48) & (_code <= 57)) | (_code >= 128))
_KIND = np.where(_lower >= 128, 27 + _code % 4, np.where(_lower >= 97, _lower - 97, 26))  # letters, digits, parts of other letters
KINDS = 31

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Windows:
    """Windows of all texts of a batch: word positions and which of them hold a word."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, _BETWEEN)
        counts = np.maximum(self.words.counts, 1)
        per_text = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
        self.row = np.repeat(np.arange(len(counts)), per_text)
        nth = np.arange(len(self.row)) - (np.cumsum(per_text) - per_text)[self.row]
        start = np.minimum(nth * STRIDE, np.maximum(counts - WINDOW, 0)[self.row])
        at = start[:, None] + np.arange(WINDOW)
        self.present = (at < self.words.counts[self.row][:, None]).T
        self.at = np.where(self.present, (at + self.words.first[self.row][:, None]).T, 0)

    def characters(self, which: np.ndarray) -> np.ndarray:
        """Share of each kind of character in the given words."""
        start, size = self.words.starts[which], (self.words.ends - self.words.starts)[which]
        of = np.repeat(np.arange(len(which)), size)
        at = np.arange(len(of)) - (np.cumsum(size) - size)[of] + start[of]
        counts = np.bincount(of * KINDS + _KIND[self.words.data[at]], minlength=len(which) * KINDS)
        return (counts.reshape(-1, KINDS) / np.maximum(size, 1)[:, None]).astype(np.float32)


def word_ids(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary, from 1; 0 for others."""
    if not len(vocabulary):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def initial(vocabulary_size: int, leaning: np.ndarray, rng: np.random.Generator) -> Params:
    """Small random weights; the first number of a word's embedding starts as its leaning towards label 1."""
    normal = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    p = {"words": normal(vocabulary_size + 1, WORD_SIZE) * 0.1, "chars": normal(KINDS, CHAR_SIZE)}
    p["words"][:, 0] = leaning
    for side in "fb":
        p |= {f"in_{side}": normal(WORD_SIZE + CHAR_SIZE, 3 * STATE), f"on_{side}": normal(STATE, 3 * STATE), f"bias_{side}": np.zeros(3 * STATE, np.float32)}
    return p | {"attend": normal(2 * STATE), "out": normal(2 * STATE), "out_bias": np.full(1, -1, np.float32)}


def _layer(p: Params, side: str, gates: np.ndarray, present: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one recurrent layer, time first; a missing word leaves the state as it is."""
    n, s = gates.shape[1], STATE
    state, states = np.zeros((n, s), np.float32), np.empty((len(gates), n, s), np.float32)
    order = range(len(gates)) if side == "f" else range(len(gates) - 1, -1, -1)
    for t in order:
        own = state @ p[f"on_{side}"]
        both = _sigmoid(gates[t, :, : 2 * s] + own[:, : 2 * s])
        reset, hold = both[:, :s], both[:, s:]
        fresh = np.tanh(gates[t, :, 2 * s :] + reset * own[:, 2 * s :])
        new = np.where(present[t][:, None], fresh + hold * (state - fresh), state)
        if keep is not None:
            keep.append((t, state, own, reset, hold, fresh))
        state = states[t] = new
    return states


def forward(p: Params, ids: np.ndarray, chars: np.ndarray, present: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logit of each window; ``chars`` holds the mean character embedding of each word, or with ``keep`` the shares."""
    x = np.concatenate([p["words"][ids], chars if keep is None else chars @ p["chars"]], axis=2)
    tapes = {side: None if keep is None else [] for side in "fb"}
    states = np.concatenate([_layer(p, d, x @ p[f"in_{d}"] + p[f"bias_{d}"], present, tapes[d]) for d in "fb"], axis=2)
    heed = np.where(present, states @ p["attend"], -1e9)
    heed = np.exp(heed - heed.max(axis=0))
    heed /= heed.sum(axis=0)
    pooled = (heed[:, :, None] * states).sum(axis=0)
    if keep is not None:
        keep |= {"x": x, "tapes": tapes, "states": states, "heed": heed, "pooled": pooled}
    return pooled @ p["out"] + p["out_bias"]


def gradients(p: Params, ids: np.ndarray, chars: np.ndarray, present: np.ndarray, labels: np.ndarray) -> tuple[float, Params]:
    """Mean logistic loss and its gradient for every parameter."""
    k: dict = {}
    logits = forward(p, ids, chars, present, k)
    chance = _sigmoid(logits)
    loss = float(-np.mean(np.where(labels > 0, np.log(chance + 1e-9), np.log(1 - chance + 1e-9))))
    d = ((chance - labels) / len(labels)).astype(np.float32)
    g = {"out": k["pooled"].T @ d, "out_bias": d.sum(keepdims=True)}
    d_pooled = d[:, None] * p["out"]
    along = (k["states"] * d_pooled).sum(axis=2)
    d_heed = k["heed"] * (along - (k["heed"] * along).sum(axis=0))
    g["attend"] = np.einsum("tn,tns->s", d_heed, k["states"])
    d_states = k["heed"][:, :, None] * d_pooled + d_heed[:, :, None] * p["attend"]
    d_x = np.zeros_like(k["x"])
    for i, side in enumerate("fb"):
        d_gates, d_on, back = np.zeros((*ids.shape, 3 * STATE), np.float32), np.zeros_like(p[f"on_{side}"]), 0
        for t, state, own, reset, hold, fresh in reversed(k["tapes"][side]):
            d_new = d_states[t, :, i * STATE : (i + 1) * STATE] + back
            d_live = d_new * present[t][:, None]
            d_fresh = d_live * (1 - hold) * (1 - fresh**2)
            d_hold = d_live * (state - fresh) * hold * (1 - hold)
            d_reset = d_fresh * own[:, 2 * STATE :] * reset * (1 - reset)
            d_gates[t] = np.concatenate([d_reset, d_hold, d_fresh], axis=1)
            d_own = np.concatenate([d_reset, d_hold, d_fresh * reset], axis=1)
            d_on += state.T @ d_own
            back = d_new - d_live + d_live * hold + d_own @ p[f"on_{side}"].T
        flat = d_gates.reshape(-1, 3 * STATE)
        g |= {f"in_{side}": k["x"].reshape(len(flat), -1).T @ flat, f"on_{side}": d_on, f"bias_{side}": flat.sum(axis=0)}
        d_x += d_gates @ p[f"in_{side}"].T
    g["words"] = np.zeros_like(p["words"])
    np.add.at(g["words"], ids, d_x[:, :, :WORD_SIZE])
    g["chars"] = np.einsum("tnk,tnc->kc", chars, d_x[:, :, WORD_SIZE:])
    return loss, g


def evidence(ones: np.ndarray, counts: np.ndarray, rate: float) -> np.ndarray:
    """Log-likelihood gain of a word's own share of label 1 over the common rate."""
    share = np.clip(ones / np.maximum(counts, 1), 1e-9, 1 - 1e-9)
    return ones * np.log(share / rate) + (counts - ones) * np.log((1 - share) / (1 - rate))


def train(texts: pa.Array, labels: np.ndarray, seed: int = 3) -> tuple[np.ndarray, Params]:
    """The vocabulary's hashes and the trained weights."""
    rng = np.random.default_rng(seed)
    if not len(texts):
        return np.zeros(0, np.uint64), initial(0, np.zeros(1), rng) | {"scale": np.array([1.0, 0.0])}
    windows = Windows(texts)
    hashes = np.concatenate([Words(part["text"], _BETWEEN).hashes(fold_case=True) for part in chunks(_batches(texts))])
    text = np.repeat(np.arange(len(texts)), windows.words.counts)
    found, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    pairs = np.unique(word * len(texts) + text)  # each word once per text
    counts = np.bincount(pairs // len(texts), minlength=len(found))
    ones = np.bincount(pairs // len(texts), labels[pairs % len(texts)], len(found))
    rate = (labels.sum() + 1) / (len(labels) + 2)
    telling = evidence(ones, counts, rate) > np.log(len(found) + 1) + 2  # more than chance gives among so many words
    telling = np.flatnonzero(telling & (counts >= LEAST_TEXTS))
    leaning = np.log((ones[telling] + 2 * rate) / (counts[telling] - ones[telling] + 2 * (1 - rate))) - np.log(rate / (1 - rate))
    vocabulary = found[telling]
    p = initial(len(vocabulary), np.append(0, leaning), rng)
    ids, chars, of = np.append(word_ids(found, vocabulary), 0), windows.characters(sample), labels[windows.row]
    chars, word = np.concatenate([chars, np.zeros((1, KINDS), np.float32)]), np.append(word, len(found))
    weight = np.where(windows.present, np.append(0, leaning)[ids][word][windows.at], 0).sum(axis=0)
    worst = np.lexsort((-weight, windows.row))[np.searchsorted(windows.row, np.arange(len(texts)))]
    by_label = [np.flatnonzero(of == 0), worst[labels == 1]]
    by_label = [rows for rows in by_label if len(rows)]
    moved, squared = ({n: np.zeros_like(v) for n, v in p.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        shares = [0.75, 0.25] if len(by_label) == 2 else [1]
        picked = np.concatenate([rng.choice(rows, int(BATCH * share)) for rows, share in zip(by_label, shares)])
        at = word[windows.at[:, picked]]
        _, g = gradients(p, ids[at], chars[at], windows.present[:, picked], of[picked])
        step_size = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for n in p:
            moved[n] += 0.1 * (g[n] - moved[n])
            squared[n] += 0.01 * (g[n] ** 2 - squared[n])
            p[n] = p[n] - step_size * (moved[n] / (1 - 0.9**step) / (np.sqrt(squared[n] / (1 - 0.99**step)) + 1e-6) + 1e-3 * p[n]).astype(np.float32)
    p["scale"] = calibration(np.concatenate([worst_logits(part["text"], vocabulary, p) for part in chunks(_batches(texts))]), labels)
    return vocabulary, p


def _batches(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([texts], ["text"])


def calibration(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and shift that make the logits of whole texts probabilities: a logistic fit by Newton steps, held near 1 and 0."""
    x, start = np.stack([logits, np.ones(len(logits))], axis=1).astype(float), np.array([1.0, 0.0])
    w = start
    for _ in range(30):
        chance = _sigmoid(x @ w)
        slope = x.T @ (chance - labels) + 0.1 * (w - start)
        w = w - np.clip(np.linalg.solve((x.T * (chance * (1 - chance))) @ x + 0.1 * np.eye(2), slope), -1, 1)
    return np.array([max(w[0], 0.05), w[1]])


def worst_logits(texts: pa.Array, vocabulary: np.ndarray, p: Params) -> np.ndarray:
    """The highest window logit of each text."""
    windows = Windows(texts)
    w = windows.words
    ids = np.append(word_ids(w.hashes(fold_case=True), vocabulary), 0)
    total = np.zeros((len(w.data) + 1, CHAR_SIZE))
    np.cumsum(p["chars"][_KIND[w.data]], axis=0, out=total[1:])
    chars = ((total[w.ends] - total[w.starts]) / np.maximum(w.ends - w.starts, 1)[:, None]).astype(np.float32)
    chars = np.concatenate([chars, np.zeros((1, CHAR_SIZE), np.float32)])
    logits = [forward(p, ids[at], chars[at], here) for a in range(0, len(windows.row), 2048)
              for at, here in [(windows.at[:, a : a + 2048], windows.present[:, a : a + 2048])]]
    first = np.searchsorted(windows.row, np.arange(len(texts)))
    return np.maximum.reduceat(np.concatenate(logits), first).astype(float)


def text_scores(texts: pa.Array, vocabulary: np.ndarray, p: Params) -> np.ndarray:
    slope, shift = p["scale"]
    return _sigmoid(slope * worst_logits(texts, vocabulary, p) + shift)


def _score(vocabulary: np.ndarray, p: Params) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores = text_scores(batch["text"], vocabulary, p)
            yield batch.drop_columns(["text"]).append_column("score", pa.array(scores))

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, toxic``) teaches the network, without the rows of the held-out fold.  Only the
    text is scored; a text without words gets the score of an empty window.  ``others`` names further
    columns of ``docs`` to return.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *others)
    known = label_sample(labels, "toxic", folds, held_out, MOST_LABELS)
    sample = texts.join(F.broadcast(known), "doc_id").dropDuplicates(["text"]).orderBy("doc_id").toArrow()
    vocabulary, p = train(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.float32))
    scored = texts.mapInArrow(_score(vocabulary, p), texts.drop("text").schema.add("score", "double"))
    outside = F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out")
    return scored.select("doc_id", outside, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *others)
