"""Document quality from a sparse ensemble of rules.

1. Spark expressions turn each text into a few statistics.
2. Small regression trees are boosted on a bounded labelled sample.  Every
   path from a root is a conjunction of comparisons: a candidate rule.
3. A logistic regression with an L1 penalty weighs the rules; most weights
   become zero.
4. The rules left are compiled into one Spark column, so scoring is a plain
   projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.labels import fold, label_sample

MOST_LABELS = 10_000  # labelled documents per class used for fitting
TREES, DEPTH, CUTS = 40, 3, 24
PENALTY = 0.002

Rule = frozenset  # of (statistic, threshold, whether the statistic is above it)


def statistics(text: Column) -> dict[str, Column]:
    """Measures of a text as doubles; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    less = lambda chars: reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)
    share = lambda chars: (1 - F.length(less(chars)) / size).cast("double")
    lines, words = F.split(text, "\n"), F.split(text, " ")
    return {
        "length": F.length(text).cast("double"),
        "marks": share("#*$%&<>"),
        "bars": share("|"),
        "exclamations": share("!"),
        "capitals": (F.regexp_count(text, F.lit("[A-Z]")) / size).cast("double"),
        "word_length": (F.length(text) / F.size(words)).cast("double"),
        "distinct_words": (F.size(F.array_distinct(words)) / F.size(words)).cast("double"),
        "distinct_lines": (F.size(F.array_distinct(lines)) / F.size(lines)).cast("double"),
    }


@dataclass
class RuleModel:
    rules: list[Rule]
    weights: np.ndarray
    bias: float

    def score(self, columns: dict[str, Column]) -> Column:
        """The probability of label 1 as a column over the named statistics."""

        def holds(rule: Rule) -> Column:
            tests = [columns[n] > t if above else columns[n] <= t for n, t, above in sorted(rule)]
            return reduce(lambda a, b: a & b, tests)

        votes = [F.when(holds(rule), F.lit(float(w))).otherwise(0.0) for rule, w in zip(self.rules, self.weights)]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, votes, F.lit(self.bias))))


def tree_rules(names: list[str], values: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """All root-to-node paths of boosted trees, in the order they were grown."""
    tests = []
    for i in range(len(names)):
        cuts = np.unique(np.quantile(values[:, i], np.linspace(0, 1, CUTS + 2)[1:-1]))
        tests += [(i, float(c)) for c in cuts if 0 < (values[:, i] > c).mean() < 1]
    if not tests:
        return []
    above = np.stack([values[:, i] > c for i, c in tests], axis=1).astype(np.float32)
    raw, found = np.zeros(len(labels)), {}
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-raw))
        slope, curve = labels - chance, chance * (1 - chance)
        nodes = [(np.arange(len(labels)), frozenset())]
        for depth in range(DEPTH):
            grown = []
            for rows, path in nodes:
                g, h = slope[rows] @ above[rows], curve[rows] @ above[rows]
                sum_g, sum_h = slope[rows].sum(), curve[rows].sum()
                n = above[rows].sum(axis=0)
                gain = g**2 / (h + 1) + (sum_g - g) ** 2 / (sum_h - h + 1) - sum_g**2 / (sum_h + 1)
                gain[(n < 5) | (len(rows) - n < 5)] = 0
                best = int(np.argmax(gain))
                if gain[best] <= 1e-6:
                    raw[rows] += 0.3 * sum_g / (sum_h + 1)
                    continue
                side = above[rows, best] > 0
                for part, up in ((rows[side], True), (rows[~side], False)):
                    rule = path | {(names[tests[best][0]], tests[best][1], up)}
                    found.setdefault(rule)
                    grown.append((part, rule))
            nodes = grown
        for rows, _ in nodes:
            raw[rows] += 0.3 * slope[rows].sum() / (curve[rows].sum() + 1)
    return list(found)


def lasso(features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic weights under an L1 penalty by accelerated proximal gradient steps; the bias is free."""
    x = np.column_stack([features, np.ones(len(features))])
    rate = 4 * len(x) / max(np.linalg.norm(x, 2) ** 2, 1e-9)
    w = ahead = np.zeros(x.shape[1])
    shrink = np.append(np.full(x.shape[1] - 1, rate * penalty), 0)
    for t in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - labels) / len(x)
        new = ahead - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - shrink, 0)
        ahead, w = new + t / (t + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit(names: list[str], values: np.ndarray, labels: np.ndarray) -> RuleModel:
    if not len(labels):
        return RuleModel([], np.zeros(0), 0.0)
    rules = tree_rules(names, values, labels)
    at = {n: i for i, n in enumerate(names)}
    holds = lambda rule: np.all([(values[:, at[n]] > t) == above for n, t, above in rule], axis=0)
    features = np.stack([holds(r) for r in rules], axis=1).astype(float) if rules else np.zeros((len(labels), 0))
    weights, bias = lasso(features, labels, PENALTY)
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return RuleModel([rules[i] for i in kept], weights[kept], bias)


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, least: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, quality``) teaches the model, without the rows of the held-out fold.  Only the
    text is scored; null and empty texts are scored by their statistics.  Without labels every score is 0.5.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    measured = lambda rows: rows.select("doc_id", *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    known = label_sample(labels, "quality", folds, held_out, MOST_LABELS)
    texts = docs.select(doc_id, "text")
    sample = measured(texts.join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")).join(known, "doc_id").orderBy("doc_id").toPandas()
    names = [c for c in sample.columns if c not in ("doc_id", "label")]
    model = fit(names, sample[names].to_numpy(float), sample["label"].to_numpy(float))
    score = model.score({n: F.col(n) for n in names}).alias("score")
    scored = measured(texts).select("doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
