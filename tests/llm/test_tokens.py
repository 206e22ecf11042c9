import hashlib
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import corpus, table
from tidemark.llm import bpe
from tidemark.llm.codec import codec, tokenizer_text
from tidemark.llm.token_counts import allocate, section_token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_text())


def long_runs():
    """Made-up runs without any white space, and runs of nothing else."""
    rng = random.Random(2)
    kinds = ["ab", "abcdefghij", "é漢字かな", "  \t", "!?*=", "lo the", "a'sx1 "]
    runs = ["".join(rng.choices(k, k=2500)) for k in kinds]
    runs += ["x <|endoftext|>" + "the" * 300 + "<|endoftext|> z", "a " + " " * 700 + "b", "\n" * 700]
    return [(1000 + i, t, None) for i, t in enumerate(runs)]


def test_encoding_equals_the_tokenizer_library(spark, reference):
    rows = corpus() + long_runs()
    rows += [rows[0], rows[-1], (None, "q" * 900, None)]
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        back = reference.decode(ids, skip_special_tokens=False)
        expected[doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(back.encode()).hexdigest()] += 1
    encoded = bpe.encode(table(spark, rows), piece=100).persist()
    assert Counter((r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encoded.collect()) == expected
    texts = Counter((r.doc_id, r.text) for r in bpe.decode(encoded).collect())
    assert texts == Counter((d, t or "") for d, t, _ in rows)


def test_very_long_runs_at_the_default_piece_size(spark, reference):
    """Made-up texts whose runs come after blank lines and between special tokens."""
    rng = random.Random(7)
    letters = "".join(rng.choices("abcdefghij", k=6000))
    starts = ["para.\n\n", "x\n\n\n", "a  ", " \t ", "it's", "", "<|endoftext|>\n\n", "x \n<|endoftext|>"]
    texts = [a + letters + b for a, b in zip(starts, ["", "\n\nend", "  ", "'s", "<|endoftext|>", " 1", "\n", ""])]
    texts += [" " * 1_000_000, "a\n" + " " * 1_000_000 + "\nb", "\n" * 9000 + "x", letters + "\n\n" + letters + "\n\n\n" + "!" * 5000]
    docs = table(spark, [(i, t, None) for i, t in enumerate(texts)])
    ids = {r.doc_id: r.ids for r in bpe.encode(docs).collect()}
    counts = Counter()
    for r in section_token_counts(docs).collect():
        counts[r.doc_id] += r.n_tokens
    for i, text in enumerate(texts):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert ids[i] == expected
        assert counts[i] == len(expected)


def test_joined_pieces_equal_one_encoding():
    coder, rng = codec(tokenizer_text()), random.Random(4)
    for _ in range(200):
        run = "".join(rng.choices(rng.choice(["ab", "aeinrst", "thequickbrown"]), k=rng.randrange(2, 300)))
        size = rng.randrange(1, 40)
        parts = [coder.encode_run(run[i : i + size].encode()) for i in range(0, len(run), size)]
        assert bpe.join_all(parts, coder) == coder.encode_run(run.encode())


def test_crossing_tokens_go_to_the_larger_part():
    assert allocate(np.array([2, 5, 9]), np.array([3, 7, 9])).tolist() == [0, 1, 1]
    assert allocate(np.array([4]), np.array([2, 4])).tolist() == [0]


def test_tokens_of_each_line_by_character_offsets(spark, reference):
    rows = [(i, t, None) for i, t in enumerate(["one line\n\n  two words\nend", "\n", "a b\n" * 3, "no break", "", "tail\n", "x\n\n\n\ny"])]
    rows += [rows[0], (None, "a b\nc", None)]
    expected = Counter()
    for doc_id, text, _ in rows:
        lines = text.splitlines(keepends=True) or [""]
        starts = [sum(map(len, lines[:i])) for i in range(len(lines) + 1)]
        counts = [0] * len(lines)
        for a, b in reference.encode(text, add_special_tokens=False).offsets:
            shares = [min(b, starts[i + 1]) - max(a, starts[i]) for i in range(len(lines))]
            counts[shares.index(max(shares))] += 1
        expected.update((doc_id, i, starts[i], starts[i + 1], n) for i, n in enumerate(counts))
    assert Counter(map(tuple, section_token_counts(table(spark, rows)).collect())) == expected
    assert section_token_counts(table(spark, rows).limit(0)).count() == 0
    assert bpe.encode(table(spark, rows).limit(0)).count() == 0


def test_section_counts_add_up_to_the_whole_text(spark, reference):
    rows = corpus()
    found = section_token_counts(table(spark, rows)).collect()
    texts = {d: t or "" for d, t, _ in rows}
    totals, parts = Counter(), {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.section)):
        totals[r.doc_id] += r.n_tokens
        parts[r.doc_id] = parts.get(r.doc_id, "") + texts[r.doc_id][r.start : r.stop]
    assert parts == texts
    assert all(totals[d] == len(reference.encode(t, add_special_tokens=False).ids) for d, t in texts.items())
