import hashlib
import random

import numpy as np
import pyarrow as pa

from tests.llm.texts import WORD, corpus, table, words
from tidemark.llm.components import components
from tidemark.llm.near_duplicates import near_duplicate_groups, shingle_sets, sketch
from tidemark.llm.repeated_spans import without_repeats
from tidemark.llm.words import Words, span_hashes

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, size):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def linked_groups(rows, size, percent):
    sets, group = {r[0]: shingles(r[1], size) for r in rows}, {r[0]: r[0] for r in rows}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), g) for k, g in group.items()}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


def test_near_duplicates_equal_all_pairs_comparison(spark):
    rows = corpus()
    docs = table(spark, rows + [rows[3], (None, rows[0][1], None)])
    found = near_duplicate_groups(docs, shingle_words=4, percent=80).collect()
    expected = linked_groups(rows, 4, 80)
    assert len(found) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def cut_by_all_windows(rows, window):
    """Words, removed words and the hash of what is left, from a dictionary of all windows."""
    first, expected = {}, {}
    for doc_id, text, _ in rows:
        w = WORD.findall(text or "")
        gone = set()
        for i in range(len(w) - window + 1):
            if first.setdefault(tuple(w[i : i + window]), doc_id) < doc_id:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected[doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return expected


def test_words_in_repeated_windows_are_cut(spark):
    rows, window = corpus(), 50
    expected = cut_by_all_windows(rows, window)
    found = without_repeats(table(spark, rows + [rows[3]]), window).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected
    assert any(r.n_removed for r in found)
    texts = dict((r[0], r[1]) for r in rows)
    for r in found:
        assert r.kept_text == texts[r.doc_id] if not r.n_removed else len(WORD.findall(r.kept_text)) == r.n_words - r.n_removed
    assert without_repeats(table(spark, rows).limit(0)).count() == 0


def test_one_phrase_in_every_text(spark):
    rng = random.Random(6)
    phrase = " ".join(words(rng, 14))
    rows = [(i, " ".join([*words(rng, rng.randrange(9)), phrase, *words(rng, rng.randrange(9), 3)]), None) for i in range(1500)]
    found = without_repeats(table(spark, rows), window=16).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == cut_by_all_windows(rows, 16)
    assert 0 < sum(r.n_removed > 0 for r in found) < len(rows)


def test_different_windows_with_half_a_hash_in_common_are_no_repeats(spark):
    texts = [f"one phrase that many different texts have in common {i}" for i in range(400_000)]
    words = Words(pa.array(texts))
    half = span_hashes(words.hashes(), words.first[:-1], words.first[1:]).astype(np.uint32)
    _, at, n = np.unique(half, return_inverse=True, return_counts=True)
    alike = [texts[i] for i in np.flatnonzero(n[at] > 1)]
    assert len(alike) > 10
    found = without_repeats(table(spark, [(i, t, None) for i, t in enumerate(alike)]), window=10).collect()
    assert [r.doc_id for r in found if r.n_removed] == []


def test_similar_texts_with_unlike_sketches_are_linked(spark):
    rows = []
    for n in range(0, 200_000, 20_000):  # pairs with 8 of 10 words in common
        texts = [" ".join(f"{i}.{w}" for w in (*range(8), end)) for i in range(n, n + 20_000) for end in "ab"]
        bands, bits = sketch(*shingle_sets(pa.array(texts), 1))
        unlike = np.bitwise_count(bits[::2] ^ bits[1::2]).sum(axis=1) > 60
        for i in np.flatnonzero(unlike & (bands[::2] == bands[1::2]).any(axis=1)):
            rows += [(len(rows), texts[2 * i], None), (len(rows) + 1, texts[2 * i + 1], None)]
    assert rows
    found = near_duplicate_groups(table(spark, rows), shingle_words=1, percent=80).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)
