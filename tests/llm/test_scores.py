import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import lower_words, WORD, corpus, table, words
from tidemark.llm import lattice, source_mix, toxicity
from tidemark.llm.line_frequency import line_frequency_rules
from tidemark.llm.rule_ensemble import quality_scores
from tidemark.llm.source_mix import mix, quotas, route
from tidemark.llm.toxicity import toxicity_scores
from tidemark.llm.vector_search import nearest


def test_text_statistics_equal_plain_counting(spark):
    rows = corpus()
    found = {r.doc_id: r for r in line_frequency_rules(table(spark, rows), host="source").collect()}
    for doc_id, text, _ in rows:
        text = text or ""
        w = WORD.findall(text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often, repeated = Counter(windows), set()
        for i, x in enumerate(windows):
            repeated |= set(range(i, i + 5)) if often[x] > 1 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_boilerplate_of_one_host_rejects_only_documents_made_of_it(spark):
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(30))
    menu = "home news sport weather contact about imprint terms privacy help"
    rows = [(i, f"{menu}\n{own(i)}", "north") for i in range(30)] + [(30, f"{menu}\nlast word", "north"), (31, f"{menu}\nlast word", "south")]
    found = {r.doc_id: r.kept for r in line_frequency_rules(table(spark, rows)).collect()}
    assert found == {i: i != 30 for i in range(32)}


def test_quotas_fill_and_reshare():
    assert quotas({"a": 100, "b": 100}, (5, 2, 1), 3) == pytest.approx({"a": 1000 / 7, "b": 400 / 7})
    assert quotas({"a": 10, "b": 190, None: 0}, (5, 2, 1), 3) == pytest.approx({"a": 30, "b": 170, None: 0})


def test_flow_meets_shared_quotas_and_shares_repeats():
    taken = route({("a",): 100, ("a", "b"): 100, ("b",): 100}, {"a": 150, "b": 300})
    assert sum(taken.values()) == 450 and taken[("b",)] <= 200 and taken[("a", "b")] >= 100


def test_mix_meets_targets_and_repeats(spark):
    rows = corpus()
    docs = table(spark, rows)
    found = mix(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 5
    assert sorted((r.doc_id, r.taken) for r in found) == sorted((r.doc_id, r.taken) for r in mix(docs.repartition(5)).collect())
    assert mix(docs.limit(0)).count() == 0


def test_mix_of_one_large_source_adds_up_over_many_slices(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 60))), "large" if i % 20 else "small") for i in range(3000)]
    monkeypatch.setattr(source_mix, "PICKED_AT_ONCE", 10)
    found = {}
    for at_once, most_sent in ((7, 10_000), (10**6, 0)):
        monkeypatch.setattr(source_mix, "SUMMED_AT_ONCE", at_once)
        monkeypatch.setattr(source_mix, "MOST_SENT", most_sent)
        found[at_once] = sorted(mix(table(spark, rows)).collect())
    assert found[7] == found[10**6]
    sizes = {i: len(t.split()) for i, t, _ in rows}
    assert all(r.size == sizes[r.doc_id] and r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in found[7])
    for source in ("large", "small"):
        own = [r for r in found[7] if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60


def labelled(spark, mark):
    """Made-up texts of which a third carries ``mark(rng)``; the label says which."""
    rng, rows, labels = random.Random(1), [], []
    for i in range(400):
        w, bad = [f"w{rng.randrange(80)}" for _ in range(rng.randrange(20, 90))], i % 3 == 0
        if bad:
            w = mark(w, rng)
        rows.append((i, " ".join(w), "s"))
        labels.append((i, int(not bad), int(bad)))
    odd = [(1000, None, None), (1001, "", "s"), (1002, "\n", "s")]
    return table(spark, rows + odd), spark.createDataFrame([*labels, (5000, None, None)], "doc_id long, quality int, toxic int")


def accuracy(found, labels, name):
    truth = {r.doc_id: r[name] for r in labels.collect()}
    outside = [r.predicted == truth[r.doc_id] for r in found if r.held_out and r.doc_id in truth]
    assert all(0 <= r.score <= 1 for r in found)
    return np.mean(outside)


def test_rules_learn_quality(spark):
    docs, labels = labelled(spark, lambda w, rng: [x + "***" for x in w])
    found = quality_scores(docs, labels).collect()
    assert len(found) == 403 and accuracy(found, labels, "quality") > 0.95
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_network_learns_toxic_words(spark):
    docs, labels = labelled(spark, lambda w, rng: [x if rng.random() > 0.1 else rng.choice(["badword", "worseword"]) for x in w] + ["badword"])
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == 403 and accuracy(found, labels, "toxic") > 0.9
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_network_gradients():
    rng = np.random.default_rng(0)
    p = {k: v.astype(float) for k, v in toxicity.initial(10, np.zeros(11), rng).items()}
    ids, chars = rng.integers(0, 11, (32, 4)), rng.random((32, 4, toxicity.KINDS))
    present, labels = np.arange(32)[:, None] < np.array([32, 10, 1, 20]), np.array([1, 0, 1, 0.0])
    slopes = toxicity.gradients(p, ids, chars, present, labels)[1]
    for name, values in p.items():
        at, loss = (0,) * values.ndim, []
        for step in (0.01, -0.01):
            values[at] += step
            loss.append(toxicity.gradients(p, ids, chars, present, labels)[0])
            values[at] -= step
        assert (loss[0] - loss[1]) / 0.02 == pytest.approx(float(slopes[name][at]), abs=2e-4)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_lattice_sums_all_segmentations():
    spec = lattice.model_bytes()
    sp = lattice._processor(spec)
    weights = np.log(np.random.default_rng(1).dirichlet(np.ones(sp.get_piece_size() + 1)))

    def brute(text):
        if not text:
            return 1.0
        pieces = [(text[:n], sp.piece_to_id(text[:n])) for n in range(1, len(text) + 1)]
        ways = [math.exp(weights[i]) * brute(text[len(p) :]) for p, i in pieces if sp.id_to_piece(i) == p]
        if sp.id_to_piece(sp.piece_to_id(text[0])) != text[0]:
            in_bytes = math.exp(sum(weights[sp.piece_to_id(f"<0x{b:02X}>")] for b in text[0].encode()))
            ways.append(in_bytes * brute(text[1:]))
        return sum(ways)

    words = ["the", "tion", "heréth", "a", "x\U0001f642y", "www"]
    found = lattice.word_log_probabilities(words, weights, spec)
    assert found == pytest.approx([math.log(brute(lattice.START + w)) for w in words])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_word_count_likelihood(spark):
    rows = corpus()
    tokens = {d: lower_words(t) + ["\n"] for d, t, _ in rows}
    held = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in tokens}
    c = Counter(x for d, w in tokens.items() if not held[d] for x in w)
    total, distinct = sum(c.values()), len(c)
    repeated = next(r for r in rows if held[r[0]])  # teaches nothing, so counts stay as they are
    found = lattice.likelihoods(table(spark, [*rows, repeated])).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        w = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(w), sum(c[x] > 0 for x in w), total)
        assert r.base_score == pytest.approx(sum(math.log10((c[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in w))
        assert r.score < 0


def test_nearest_vectors_equal_full_search(spark):
    rng = np.random.default_rng(3)
    v = rng.standard_normal((600, 40))
    v[100:140] = v[99]  # a group of equal vectors: ties go to the smaller id
    odd = [(900, None), (901, [0.0] * 40), (902, [float("nan")] * 40), (903, [None] * 40)]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + odd
    from pyspark.sql import functions as F

    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    lengths, expected = np.sqrt((v * v).sum(axis=1)), {}
    for q in range(0, 600, 50):
        score = (v * v[q]).sum(axis=1) / (lengths * lengths[q])
        score[q] = -2
        expected |= {(q, rank + 1): int(i) for rank, i in enumerate(np.lexsort((np.arange(600), -score))[:5])}
    got = {(r.query_id, r.rank): r.vec_id for r in found}
    assert got.keys() == expected.keys()
    assert sum(got[k] == expected[k] for k in got) >= 0.9 * len(got)
